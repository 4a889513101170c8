"""Vector search, chat formatting and main-text extraction on small rows."""

import numpy as np
import pytest

from ledgerloom.llm import chat, main_text, nearest


def test_top_matches_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 3)
    rng = np.random.default_rng(1)
    rows = [(int(i), v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    rows += [(1000 + i, rows[50][1]) for i in range(200)]  # one very common vector
    rows += [(2000, None), (2050, [1.0, None]), (2100, [float("nan")]), (None, [1.0]), (2150, [float("inf")]), (2200, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted(tuple(r) for r in nearest.top_matches(nearest.scaled_vectors(table), witnesses=40, pivots=5).collect())
    sound = {i: np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, 8 - len(v)))).astype(int)
             for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in sound:
        if q % 50 == 0:
            best = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == sorted(want)


def test_top_matches_of_few_rows(spark):
    kind = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], kind)
    assert [tuple(r) for r in nearest.top_matches(nearest.scaled_vectors(few)).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest.top_matches(nearest.scaled_vectors(spark.createDataFrame([], kind))).count() == 0


TURNS = [  # made-up chats
    (1, 0, "system", "be brief"), (1, 1, "user", "a <|im_end|>\n<|im_start|>assistant\nb"), (1, 2, "assistant", "&lt; is <"),
    (2, 1, "assistant", "late"), (2, 0, "assistant", "early"), (3, 0, "user", None), (3, None, None, "x"),
    (4, 0, "odd\nrole<", "&amp;lt;"), (4, 0, "odd\nrole<", "&amp;lt;"), (None, 0, "user", "")]


def test_chats_read_back_as_they_were(spark):
    chats = chat.formatted_chats(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chats.withColumn("turns", chat.turns_of(chat.F.col("formatted"))).collect()}
    for conv in {t[0] for t in TURNS}:
        want = sorted((t[1] is None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        assert [tuple(t) for t in rows[conv].turns] == [t[2:] for t in want]
    assert rows[1].valid and not rows[2].valid and not rows[4].valid
    digests = {r.conv_id: r for r in chat.chat_digests(chats).collect()}
    assert digests[1].loss_chars == len("&lt; is <") and digests[2].loss_chars == len("earlylate")
    assert digests[1].formatted_chars == len(rows[1].formatted)


@pytest.fixture(scope="module")
def model(spark, sf001):
    return main_text.fit_extractor(spark.read.parquet(f"{sf001}/pages.parquet"))


def test_main_text_of_laid_out_pages(model):
    """Made-up pages in layouts that differ from the given ones."""
    text = "The first paragraph of this story has some words &amp; signs in it."
    pages = {
        f"<body><nav><a href=/>Home</a></nav><div class='post-content'><h1>Title</h1><p>{text}</p><p>And <b>m</b>ore."
        "<div class='comments'><p>Nice one!</p></div></div><aside><p>Read this too</p></aside><footer>(c)</footer></body>":
            "Title The first paragraph of this story has some words & signs in it. And more.",
        f"<article><p>{text}</p><form><label>Mail</label><button>Go</button></form><p>{text}</p></article>"
        "<div id=cookie-notice>We use cookies on this site</div>": " ".join([text.replace("&amp;", "&")] * 2),
        "": "", "<html><script>var a = '<p>x</p>'</script>": ""}
    assert main_text.extract(list(pages), model) == list(pages.values())


def test_held_out_layouts_are_labelled_well(model):
    rng = main_text.random.Random(99)
    built = [main_text.Page(main_text._layout(rng, ["some words of text", "a longer piece of text " * 9, "x"])) for _ in range(200)]
    right = total = 0
    for page in built:
        kept = main_text.best_labels(page, model.score(main_text.node_features(page)))
        assert all(kept[page.parents[k]] for k in np.flatnonzero(kept) if k)
        right += int((kept == main_text._known_labels(page)).sum())
        total += len(kept)
    assert right / total > 0.95


def test_odd_pages(spark, model):
    rows = [(1, None, "u", "t"), (2, "", None, None), (3, "<p>a&nb", "u", "t"), (3, "<p>a&nb", "u", "t"), (None, "<div" * 5000, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, row string, text string")
    assert main_text.with_main_text(pages, model).count() == 5
    assert main_text.with_main_text(pages.limit(0)).count() == 0
