"""Main-text extraction from web pages with boosted trees over DOM nodes.

Every block element gets a score from its tag, the words of its class, id and
role, its depth, the text and link density of its subtree and how it compares
with its siblings.  The labels of a page are then chosen together: an element
can hold main text only if its parent does, and the choice with the best total
score wins, so no paragraph is kept from a discarded sidebar.

The trees are fitted on pages whose labels are known because they are laid out
here: text blocks of a bounded sample of the input's own pages are dealt into
random layouts of articles, menus, comments, notices and so on.
"""

from __future__ import annotations

import html
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.boosting import BoostedTrees, fit
from ledgerloom.llm.dom import Page
from ledgerloom.llm.tables import carried, read_table

#: Pages whose text blocks fill the training layouts, and layouts built from them.
SAMPLE_PAGES = 200
LAYOUTS = 400
SEED = 11

#: Words that sites commonly use in class, id and role, by what they tell about an element.
CONTENT_WORDS = frozenset("article articles body content entry main post prose story text".split())
OTHER_WORDS = frozenset("""ad ads advert advertisement advertising alert author banner bar breadcrumb breadcrumbs
    button comment comments complementary consent contentinfo cookie cookies disclaimer discussion dialog disqus footer
    form gdpr header login masthead menu message modal nav navbar navigation newsletter notice pagination pager popup
    privacy promo promoted recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe subscription tags toolbar topbar trending widget widgets""".split())
TAG_KINDS = {
    "article": 1, "main": 1,
    "nav": 2, "menu": 2, "header": 3, "footer": 4, "aside": 5, "form": 6, "button": 6, "fieldset": 6, "dialog": 6,
    "p": 7, "blockquote": 7, "pre": 7, "h1": 8, "h2": 8, "h3": 8, "h4": 8, "h5": 8, "h6": 8,
    "ul": 9, "ol": 9, "li": 9, "dl": 9, "table": 10, "tr": 10, "td": 10, "body": 11, "html": 11, "#page": 11}
KINDS = 12


def node_features(page: Page) -> np.ndarray:
    """One row of numbers per element."""
    own, linked, runs = page.own_text()
    parents, ends = np.array(page.parents), np.array(page.ends)
    first = np.arange(len(parents))

    def whole(values: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(values)]
        return total[ends] - total[first]

    text, links, blocks = whole(own), whole(linked), whole(runs)
    kinds = [TAG_KINDS.get(t, 0) for t in page.tags]
    good = np.array([not CONTENT_WORDS.isdisjoint(n) for n in page.names], float)
    bad = np.array([not OTHER_WORDS.isdisjoint(n) for n in page.names], float)
    for k, kind in enumerate(kinds):
        good[k] = good[k] or kind == 1
        bad[k] = bad[k] or 2 <= kind <= 6
    inside_good, inside_bad = good.copy(), bad.copy()
    for k in range(1, len(parents)):  # parents come first
        inside_good[k] = max(inside_good[k], inside_good[parents[k]])
        inside_bad[k] = max(inside_bad[k], inside_bad[parents[k]])
    siblings = np.bincount(parents[1:], minlength=len(parents)).astype(float)
    above = np.maximum(parents, 0)
    size = ends - first
    return np.column_stack([
        np.eye(KINDS)[kinds], good, bad, inside_good, inside_bad, whole(good) - good > 0, page.depths,
        np.log1p(text), np.log1p(own), links / np.maximum(text, 1), text / size, text / np.maximum(blocks, 1),
        np.log1p(size), siblings[above], text / np.maximum(text[above], 1), first / len(parents),
        text / max(text[0], 1)])


def best_labels(page: Page, scores: np.ndarray) -> np.ndarray:
    """The labelling of highest total score in which only children of kept elements are kept."""
    gain = scores.copy()
    for k in range(len(gain) - 1, 0, -1):
        if gain[k] > 0:
            gain[page.parents[k]] += gain[k]
    kept = gain > 0
    for k in range(1, len(kept)):
        kept[k] = kept[k] and kept[page.parents[k]]
    return kept


def _layout(rng: random.Random, blocks: list[str]) -> str:
    """A page with known labels: ``data-main`` is 1 around its main text and 0 around anything else."""
    def some(most: int) -> list[str]:
        return [html.escape(rng.choice(blocks)) for _ in range(rng.randint(1, most))]

    def short() -> str:
        return " ".join(rng.choice(blocks).split()[:rng.randint(1, 5)])

    def other() -> str:
        kind = rng.choice(["nav", "header", "footer", "aside", "form", "words", "words", "words"])
        word = rng.choice(sorted(OTHER_WORDS))
        named = f' class="{rng.choice(["", "site-", "c-", "page_"])}{word}{rng.choice(["", "-box", "_list", " wide"])}"'
        tag, attribute = ("div", named) if kind == "words" else (kind, named if rng.random() < 0.3 else "")
        if rng.random() < 0.5:
            inside = "<ul>" + "".join(f'<li><a href="/x">{html.escape(short())}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"
        else:
            inside = "".join(rng.choice([f"<p>{t}</p>", t]) for t in some(3))
        return f'<{tag} data-main="0"{attribute}>{inside}</{tag}>'

    def paragraph(text: str) -> str:
        tag = rng.choice(["p"] * 8 + ["blockquote", "h2", "div", "pre"])
        listed = "<ul>" + "".join(f"<li>{t}</li>" for t in some(3)) + "</ul>"
        return listed if rng.random() < 0.06 else f"<{tag}>{text}</{tag}>"

    parts = [f"<h1>{html.escape(short())}</h1>"] * (rng.random() < 0.8) + [paragraph(t) for t in some(rng.choice([1, 3, 12]))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        parts.insert(rng.randint(0, len(parts)), other())
    opening, closing = rng.choice(
        [("<article{}>", "</article>")] * 3 + [("<main{}>", "</main>"), ("<main{}><article>", "</article></main>")]
        + [(f'<div class="{w}"{{}}>', "</div>") for w in ("post-content", "entry", "article-body", "content", "story", "text")])
    main = opening.format(' data-main="1"') + "".join(parts) + closing
    around = [other() for _ in range(rng.randint(0, 4))], [other() for _ in range(rng.randint(0, 4))]
    inner = "".join(around[0]) + main + "".join(around[1])
    for _ in range(rng.choice([0, 0, 1, 2])):
        inner = f"<div{rng.choice(['', ' id=wrap', ' class=row'])}>{inner}</div>"
    return f"<html><body>{inner}</body></html>"


def _known_labels(page: Page) -> np.ndarray:
    """1 for elements of the main text and for all that they stand in."""
    inside, labels = np.zeros(len(page.tags), bool), np.zeros(len(page.tags), bool)
    for k in range(1, len(inside)):
        mark = page.marks.get(k)
        inside[k] = 'data-main="1"' in mark if mark else inside[page.parents[k]]
    for k in range(len(inside) - 1, 0, -1):
        labels[k] |= inside[k]
        labels[page.parents[k]] |= labels[k]
    return labels


def fit_extractor(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, layouts: int = LAYOUTS) -> BoostedTrees:
    """Fit the trees; reads at most ``sample_pages`` whole pages, those of lowest page_id hash."""
    known = pages.filter("html is not null and page_id is not null")
    drawn = [r["page_id"] for r in known.select("page_id").distinct()
             .orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages).collect()]

    def runs(html: pa.Array) -> pa.Array:
        return pa.array([[run for _, run, _ in Page(h).runs] for h in html.to_pylist()], pa.list_(pa.string()))

    found = known.filter(F.col("page_id").isin(drawn)).dropDuplicates(["page_id"]) \
        .select(F.explode(F.arrow_udf(runs, "array<string>")("html")).alias("run")).distinct().collect()
    blocks = sorted(r["run"] for r in found) or ["text"]
    rng = random.Random(SEED)
    built = [Page(_layout(rng, blocks)) for _ in range(layouts)]
    return fit(np.concatenate([node_features(p) for p in built]),
               np.concatenate([_known_labels(p) for p in built]).astype(float))


def extract(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    read = [Page(p) for p in pages]
    if not read:
        return []
    scores = np.split(model.score(np.concatenate([node_features(p) for p in read])),
                      np.cumsum([len(p.tags) for p in read])[:-1])
    out = []
    for page, score in zip(read, scores):
        kept = best_labels(page, score)
        out.append(" ".join(run for node, run, _ in page.runs if kept[node]))
    return out


def with_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``pages(page_id, html, ...)`` as ``row``, with the main text of each in ``text``.

    A null, empty or text-free page has an empty text.  Character references are
    decoded, white space within a block becomes one space, and blocks are joined
    by one.  Broken markup is read as far as it makes sense.  Repeated rows are
    handled alike; an empty table gives an empty result.
    """
    model = model or fit_extractor(pages)
    rows = carried(pages.select(*[c for c in pages.columns if c != "html"], "html"), html="html")
    slim = rows.select(F.struct(*[F.col(f"row.`{c}`") for c in pages.columns if c != "html"]).alias("row"), "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = extract([h or "" for h in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    return slim.mapInArrow(run, f"row {slim.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    found = with_main_text(read_table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
