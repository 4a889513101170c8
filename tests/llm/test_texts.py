"""Quality rules, personal data, secrets, packing and piece coding on small texts."""

import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import packing, personal, pieces, quality, secrets
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, row int, m int"


def docs_of(spark, texts, lang="en"):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 1, 2) for i, t in enumerate(texts)], SCHEMA)


ODD_TEXTS = [None, "", " \n ", "one", "é日本 \U0001F600", "a\n\nb  c\t", "word " * 30_000, "x" * 50_000, "</s> <|endoftext|> a<|endoftext|>b"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    marked = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
    lines, doubled = [], 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            doubled += line in lines
            lines.append(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(marked)


def test_counts_match_their_definition():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = "".join(rng.choice(list("ab é#|\n\t  "), rng.integers(0, 60)))
        assert quality.measure(text)[:5] == plain_counts(text)


def test_bound_is_exact():
    for hits, trials, error in ((0, 300, 0.05), (3, 50, 0.01), (49, 50, 0.1), (120, 20_000, 1e-4)):
        rate = quality.upper_bound(hits, trials, error)
        tail = sum(math.exp(math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                            + k * math.log(rate) + (trials - k) * math.log1p(-rate)) for k in range(hits + 1))
        assert tail == pytest.approx(error, rel=1e-6)
    assert quality.upper_bound(5, 5, 0.05) == quality.upper_bound(0, 0, 0.05) == 1.0


def test_cutoffs_catch_junk_and_keep_good_texts(spark):
    """Made-up texts: plain sentences are good, those full of signs are bad."""
    rng = np.random.default_rng(2)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(400)]
    good = [" ".join(rng.choice(vocabulary, 60)) for _ in range(3000)]
    bad = [" ".join(w + "***" for w in rng.choice(vocabulary, 60)) for _ in range(300)]
    docs = docs_of(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 3000), 0) for i in range(3300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.judged(docs, labels).filter("kept").collect()}
    assert len(kept & set(range(3000))) > 2970 and not kept & set(range(3000, 3300))
    few = labels.filter("doc_id % 100 = 0")
    assert quality.judged(docs, few).filter("kept").count() == 3300  # nothing can be vouched for
    stayed = quality.keep_good(docs, labels)
    assert stayed.columns == docs.columns and {r.doc_id for r in stayed.collect()} == kept


def test_rare_languages_meet_the_shared_cutoffs(spark):
    """Made-up measures: in the rarer languages, too, bad texts are full of signs."""
    measured = spark.range(12_000).selectExpr(
        "id as doc_id", "case when id % 10 > 1 then 'en' else 'l' || (id div 20 % 6) end as lang", "id % 20 not in (0, 2) as good") \
        .selectExpr("doc_id", "lang", "good", "named_struct('n_words', 60L, 'n_repeat_words', 0L, 'symbols', if(good, 0L, 300L), "
                    "'repeats', 0L, 'repeated_lines', 0L, 'capitals', 0L, 'exclamations', 0L, 'long_words', 0L) as m")
    cutoffs = quality.fit_cutoffs(measured, measured.selectExpr("doc_id", "int(good) as quality"))
    assert {c.stratum for c in cutoffs if c.limits} == {"en", quality.OTHER}
    assert measured.filter(quality.passes(cutoffs) != F.col("good")).count() == 0


def test_every_language_with_enough_labels_has_its_own_test():
    many = {f"l{i}": 2000 for i in range(90)}
    assert sorted(quality.testable(many | {"few": 50}, 0.01, 0.05)) == sorted(many)
    assert quality.testable({"few": 50, "some": 300}, 0.01, 0.05) == []
    assert quality.testable({"few": 50, "some": 400}, 0.01, 0.05) == ["some"]


def test_odd_texts_are_judged(spark):
    labels = spark.createDataFrame([(None, 1), (3, None), (3, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judged(docs_of(spark, ODD_TEXTS, None), labels).collect()}
    assert len(found) == len(ODD_TEXTS) and found[0].n_words == 0 and not any(r.kept for r in found.values())
    assert quality.judged(docs_of(spark, []), labels).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_plain_identifiers_match_their_patterns():
    rng = np.random.default_rng(4)
    parts = ["a", "b.", "@", "x-", "12", "3", ".", "+", " ", "(", ")", "255", "256", "4111111111111111", "-", "é", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 25)))
        want = []
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                        or kind == "card" and 12 <= len(digits) <= 19 and personal.passes_luhn(digits) \
                        or kind == "phone" and 9 <= len(digits) <= 15:
                    want.append((kind, *m.span()))
        assert sorted(personal.plain_spans(text)) == sorted(want), text


@pytest.mark.parametrize("text, kind, part", [
    # Made-up identifiers in disguise.
    ("write to jane.doe (at) example [dot] com today", "email", "jane.doe (at) example [dot] com"),
    ("write to jane at example dot com today", "email", "jane at example dot com"),
    ("write to jаne@exаmple.com", "email", "jаne@exаmple.com"),
    ("call plus one four one five five five five zero one nine nine now", "phone",
     "plus one four one five five five five zero one nine nine"),
    ("call +1 415 five five five 0199 now", "phone", "+1 415 five five five 0199"),
    ("call plus 1 four one five 555 0199 now", "phone", "plus 1 four one five 555 0199"),
    ("host one nine two dot one six eight dot one dot one is up", "ip", "one nine two dot one six eight dot one dot one"),
    ("host 192 dot 168 dot one dot 1 is up", "ip", "192 dot 168 dot one dot 1"),
    ("server １９２.168.0.1 is up", "ip", "１９２.168.0.1")])
def test_disguised_identifiers_are_found_in_place(text, kind, part):
    plain, added = personal.find_personal(text)
    assert [(k, text[a:b]) for k, a, b in added] == [(kind, part)]


@pytest.mark.parametrize("text, whole", [
    # Made-up addresses of which a part stands undisguised.
    ("write to \u0430lice@example.com now", "\u0430lice@example.com"),
    ("write to alice@example.c\u043em now", "alice@example.c\u043em"),
    ("write to jane@mail.example dot com now", "jane@mail.example dot com")])
def test_partly_disguised_identifiers_are_masked_whole(text, whole):
    plain, added = personal.find_personal(text)
    assert len(plain) == 1 and [text[a:b] for _, a, b in added] == [whole]
    assert personal._masked(pa.array([text])).to_pylist() == ["write to <email> now"]


def test_ordinary_words_are_no_identifiers():
    for text in ("we met at home. dot the i at one or two", "at one two three", "look at example.com", ""):
        assert personal.find_personal(text) == ([], [])


def test_masking_replaces_only_the_spans(spark):
    docs = docs_of(spark, [*ODD_TEXTS, "mail a@b.co or +1 (437) 555-0689!"])
    masked = personal.mask_personal(docs)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns
    assert texts == dict(enumerate([*ODD_TEXTS, "mail <email> or <phone>!"]))


def test_secret_patterns_and_learned_settings():
    """Made-up credentials; the field must carry over to a name that no pattern has."""
    rng = np.random.default_rng(5)
    random_text = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    texts = [f"some words here and there token = \"{random_text(40)}\" and more words follow after it now" for _ in range(80)]
    texts += ["some ordinary words of a text that has no secret in it, only order 20240131a and words " * 2] * 40
    find = secrets.finder(secrets.fit_field(texts))
    text = 'before it pwd = "Xk29fj3kd02kdQ93" and some more words follow here'
    plain, added = find(text)
    assert plain == [] and [text[a:b] for _, a, b in added] == ["Xk29fj3kd02kdQ93"]
    assert find("PassWord: 'abc123' AKIA" + "Z" * 16)[0] == [("assign", 0, 17), ("access", 19, 39)]
    assert find("") == ([], [])
    assert secrets.finder(secrets.fit_field([]))(text) == ([], [])


def test_secrets_of_letters_only_or_split_by_signs_are_found_whole():
    """Made-up credentials of a make that no pattern covers."""
    rng = np.random.default_rng(8)
    random_text = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    texts = [f"some words here and there token: {random_text(40)} and more words follow after it now" for _ in range(80)]
    texts += ["some ordinary words of a text: internationalisation has no secret in it, and words " * 2] * 40
    find = secrets.finder(secrets.fit_field(texts))
    for secret in ("correcthorsebattery", "Xk29fj3kd02k$dQ93kfow2kd"):
        text = f"before it pwd: {secret} and some more words follow here"
        assert [text[a:b] for _, a, b in find(text)[1]] == [secret]


def test_best_labels_are_those_of_one_search_over_the_text():
    rng = np.random.default_rng(9)
    for _ in range(100):
        field = secrets.SecretField(*[rng.normal(size=w.shape) for w in vars(secrets.SecretField.empty()).values()])
        field.shape[:, 0] += 3
        words = rng.choice([" a", " pwd", ":", "=", " Xk29fj3kd02k", "$", " ordinary", "deadbeef12"], 30).tolist()
        shapes, cues = secrets._features(words)
        scores = field.emissions(shapes, cues, np.array(1))
        scores[0] += field.pairs[0]
        scores[-1] += field.pairs[:, 0]
        whole = field.viterbi(scores)
        codes = np.array([secrets.TokenCodes()[w] for w in words])
        assert secrets.best_labels(field, secrets.most_gain(field), codes, 1) == {k: label for k, label in enumerate(whole) if label}


def test_planted_secrets_are_found_in_settings_that_no_pattern_covers(spark):
    """Made-up secrets in real texts: nearly all are found, and nearly nothing else."""
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.1", "documents.parquet"))
    find = secrets.finder(secrets.fit_passages(secrets.secret_sample(docs)))
    texts = [r.text for r in docs.filter("doc_id % 10 = 3").select("text").collect() if not secrets.plain_spans(r.text)]
    assert sum(bool(find(t)[1]) for t in texts) <= 0.005 * len(texts)
    rng, alphabet = random.Random(8), string.ascii_letters + string.digits
    for setting in ("auth: {}", "Bearer {}", "credential: {}", "private_key={}", "ghp_{}", "{}", "pwd = '{}'", "Authorization: Bearer {}"):
        found = 0
        for text in texts[:200]:
            secret, words = "".join(rng.choices(alphabet, k=32)), text.split(" ")
            words.insert(rng.randrange(len(words) + 1), setting.format(secret))
            planted = " ".join(words)
            at = planted.index(secret)
            found += any(a <= at and at + 32 <= b for _, a, b in find(planted)[1])
        assert found >= 180, setting


def test_secrets_deep_in_a_text_are_learned_from(spark):
    """Made-up credentials after many short words, far from the start of the text."""
    rng = np.random.default_rng(7)
    random_text = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    filler = "so it is as we go on to be in a " * 700
    texts = [f'{filler} token = "{random_text(40)}" and {filler}' for _ in range(20)] + [filler] * 20
    passages = secrets.secret_sample(docs_of(spark, texts))
    assert sum(any(p["labels"]) for p in passages) >= 20
    find = secrets.finder(secrets.fit_passages(passages))
    text = 'so it is as we go on to be pwd = "Xk29fj3kd02kdQ93" and so on to be in it'
    assert [text[a:b] for _, a, b in find(text)[1]] == ["Xk29fj3kd02kdQ93"]


def test_pieces_are_powers_of_two_and_hold_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(path)
    rows = packing.packed_pieces(docs_of(spark, ODD_TEXTS), path).orderBy("row.doc_id", "start").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length == len(r.ids) and r.length & (r.length - 1) == 0 and r.length <= 2048 for r in rows)
    for i, text in enumerate(ODD_TEXTS):
        ids = [t for r in rows if r.row.doc_id == i for t in r.ids]
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]


def test_piece_coding_is_lossless_seeded_and_plain_without_dropout(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    texts = [*ODD_TEXTS, "  The thing\n is  ▁ here. ", "\n"]
    plain, model = pieces.PieceCoder(path, dropout=0), SentencePieceProcessor(model_file=path)
    for text in texts:
        if text and "▁" not in text:
            assert plain.encode(text).tolist() == model.encode(text)
    docs = docs_of(spark, texts)
    one, other = (pieces.encoded_texts(docs, path, 0.3, seed) for seed in (1, 2))
    first, second = ({r.row.doc_id: r.ids for r in e.collect()} for e in (one, other))
    assert first == {r.row.doc_id: r.ids for r in one.collect()} and first != second
    for encoded in (one, other):
        assert {r.row.doc_id: r.text for r in pieces.decoded_texts(encoded, path).collect()} == {
            i: t or "" for i, t in enumerate(texts)}


def test_each_occurrence_of_a_word_draws_its_own_cuts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    coder = pieces.PieceCoder(path, dropout=0.3)
    line_end = coder.encode("\n")[-1]
    ids = coder.encode("internationalisation\n" * 500)
    assert len({tuple(word.tolist()) for word in np.split(ids, np.flatnonzero(ids == line_end) + 1)}) > 20
    docs = docs_of(spark, ["internationalisation"] * 200)
    assert len({tuple(r.ids) for r in pieces.encoded_texts(docs, path, 0.3).collect()}) > 20


def test_merges_are_skipped_at_the_given_rate():
    coder = pieces.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), dropout=0.3)
    ids, ends = coder.encode_all(["there"] * 20_000, np.arange(20_000, dtype=np.uint64))
    found = Counter(tuple(ids[a:b].tolist()) for a, b in zip(np.r_[0, ends], ends))
    draws = np.random.default_rng(6).random((20_000, 20)) < 0.3
    want = Counter(tuple(coder.segment(" there", sum(1 << int(k) for k in np.flatnonzero(d)))[0]) for d in draws)
    assert len(found) > 5 and all(abs(found[cut] - want[cut]) < 400 for cut in found | want)


def test_long_and_short_words_merge_alike():
    coder = pieces.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), dropout=0.3)
    for key, word in enumerate(["thereafter", "internationalisation", "aaaaaaaaaaaaaaaa", " the", "é日"]):
        assert coder._merged_short(list(word), key) == coder._merged_long(list(word), key)
