"""The main text of web pages, by a conditional random field over blocks.

A page is read as a chain of text blocks (the leaves of its element tree).
Every block is described by the elements around it and by its text; a
linear-chain conditional random field, trained on labelled pages, labels the
whole chain at once, so that a short line inside an article stays with it.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.arrays import slices

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title textarea select option button svg iframe object canvas audio video math".split())
# An element of these kinds keeps an open paragraph outside it open.
SCOPES = frozenset("html body article section main div td th li blockquote figure aside nav header footer form table ul ol dl".split())
TAGS = ("article", "main", "section", "p", "nav", "header", "footer", "aside", "form", "ul", "ol", "li", "table", "blockquote", "figure", "figcaption", "pre", "dl")
_HEADINGS = {f"h{k}": "heading" for k in range(1, 7)}
_KNOWN_TAGS = frozenset([*TAGS, "heading"])
# Words in class, id and role attributes, by what they say about an element.
HINTS = {
    "comment": "comment comments reply replies respond discussion disqus reader",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager tabs toc skip",
    "advert": "ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner",
    "side": "sidebar side aside related recommended recommendation popular trending widget complementary more",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall disclaimer",
    "foot": "footer foot copyright legal contentinfo colophon",
    "top": "header masthead logo brand tagline topbar",
    "share": "share sharing social follow tags author byline meta",
    "body": "article content post entry story main text body",
}
_HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
FEATURES = [*(f"tag {t}" for t in TAGS), *(f"hint {h}" for h in HINTS), "heading", "in article or main", "no sentence", "words", "long", "linked", "copyright", "deep", "first", "one",
            "in nothing that surrounds articles", "hinted apart", "beside the article", "inside and hinted apart"]
# Elements and hints that stand around articles.
AROUND = frozenset("nav header footer aside form".split())
_APART = frozenset(HINTS) - {"body"}


@dataclass
class Block:
    text: str
    tags: frozenset[str]
    hints: frozenset[str]
    depth: int
    linked: int
    labelled: bool


@dataclass
class _Element:
    """An open element, with what it and those around it say about its text."""

    tag: str
    tags: frozenset[str]
    hints: frozenset[str]
    hidden: bool
    labelled: bool


class _Blocks(HTMLParser):
    """Collects text blocks. Elements left open are closed where HTML does:
    a paragraph by the next block, others with the element around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = [_Element("", frozenset(), frozenset(), False, False)]
        self.tags: Counter[str] = Counter()  # of open elements
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            inner = self.open[-1]
            self.blocks.append(Block(text, inner.tags, inner.hints, len(self.open) - 1, self.linked, inner.labelled))
        self.text, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.flush()

    def _leave(self, at: int) -> None:
        if any(e.tag not in INLINE for e in self.open[at:]):
            self.flush()
        self.tags.subtract(e.tag for e in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.flush()
            for k in range(len(self.open) - 1 if self.tags["p"] or tag == "li" else 0, 0, -1):
                if self.open[k].tag in SCOPES:
                    if self.open[k].tag == tag == "li":
                        self._leave(k)
                    break
                if self.open[k].tag == "p":
                    self._leave(k)
                    break
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        above, named = self.open[-1], dict(attrs)
        words = re.findall(r"[a-z]+", " ".join(re.sub(r"([a-z])([A-Z])", r"\1 \2", named.get(a) or "") for a in ("class", "id", "role")).lower())
        hints = above.hints | {_HINT_OF[w] for w in words if w in _HINT_OF}
        hidden = above.hidden or tag in HIDDEN or "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower()
        known = _HEADINGS.get(tag, tag)
        tags = above.tags | {known} if known in _KNOWN_TAGS and known not in above.tags else above.tags
        self.open.append(_Element(tag, tags, hints, hidden, above.labelled or "data-main" in named))
        self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1 if self.tags[tag] else 0, 0, -1):
            if self.open[k].tag == tag:
                self._leave(k)
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.text.append(data)
            if any(e.tag == "a" for e in self.open[-4:]):
                self.linked += len(data)


def blocks_of(html: str) -> list[Block]:
    """The visible text blocks of a page in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


def measures(blocks: Sequence[Block]) -> np.ndarray:
    """One row of FEATURES for each block."""
    out = np.zeros((len(blocks), len(FEATURES)))

    def inside(b: Block) -> bool:
        return not b.tags.isdisjoint(("article", "main")) or "body" in b.hints

    told = any(map(inside, blocks))  # whether the page names its article at all
    for k, b in enumerate(blocks):
        words = b.text.count(" ") + 1
        apart = not b.hints.isdisjoint(_APART)
        out[k] = [
            *(t in b.tags for t in TAGS), *(h in b.hints for h in HINTS), "heading" in b.tags, "article" in b.tags or "main" in b.tags,
            not re.search(r"[.!?…。]", b.text), min(np.log1p(words) / 5, 1.5), words > 15, min(b.linked / len(b.text), 1), "©" in b.text or "(c)" in b.text.lower(),
            min(b.depth / 10, 2), k == 0, 1,
            not apart and b.tags.isdisjoint(AROUND), apart, told and not inside(b), inside(b) and apart,
        ]
    return out


@dataclass
class ChainModel:
    """A linear-chain conditional random field with labels 0 (other), 1 (main)."""

    weights: np.ndarray  # features x 2
    steps: np.ndarray  # from label, to label

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The likeliest labels of one chain (Viterbi)."""
        if not len(rows):
            return np.zeros(0, dtype=int)
        own = (rows @ self.weights).tolist()
        (s00, s01), (s10, s11) = self.steps.tolist()
        a, b = own[0]
        back = []
        for x, y in own[1:]:
            back.append((a + s00 < b + s10, a + s01 < b + s11))
            a, b = max(a + s00, b + s10) + x, max(a + s01, b + s11) + y
        label = int(b > a)
        labels = [label]
        for choice in reversed(back):
            label = int(choice[label])
            labels.append(label)
        return np.array(labels[::-1])


def fit_chains(chains: Sequence[tuple[np.ndarray, np.ndarray]], rounds: int = 100, penalty: float = 1e-3) -> ChainModel:
    """Fit by gradient steps (Adam) on the likelihood of labelled chains, with
    forward-backward sums over all chains at once."""
    longest, n = max(len(y) for _, y in chains), len(chains)
    x, y, real = np.zeros((n, longest, chains[0][0].shape[1])), np.zeros((n, longest), dtype=int), np.zeros((n, longest), dtype=bool)
    for k, (rows, labels) in enumerate(chains):
        x[k, : len(rows)], y[k, : len(rows)], real[k, : len(rows)] = rows, labels, True
    both = real[:, 1:]
    seen = np.einsum("ntf,ntl->fl", x, np.eye(2)[y] * real[..., None])
    seen_steps = np.array([[((y[:, :-1] == i) & (y[:, 1:] == j) & both).sum() for j in (0, 1)] for i in (0, 1)], dtype=float)
    theta, m, v = np.zeros(seen.size + 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        weights, steps = theta[:-4].reshape(-1, 2), theta[-4:].reshape(2, 2)
        own = x @ weights
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, longest):
            new = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + own[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        for t in range(longest - 2, -1, -1):
            nxt = own[:, t + 1] + behind[:, t + 1]
            new = np.logaddexp(steps[:, 0] + nxt[:, :1], steps[:, 1] + nxt[:, 1:])
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        chance = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
        slope = np.concatenate([(np.einsum("ntf,ntl->fl", x, chance) - seen).ravel(), (pair.sum(axis=(0, 1)) - seen_steps).ravel()]) / real.sum() + penalty * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta = theta - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ChainModel(theta[:-4].reshape(-1, 2), theta[-4:].reshape(2, 2))


def labelled_pages(n: int = 500, seed: int = 1) -> Iterator[str]:
    """Training pages in many layouts; elements with main text carry the
    attribute ``data-main``. Their words are invented; only the elements,
    attribute words and the shape of the text differ between kinds of blocks."""
    draw = random.Random(seed)

    def words(lo: int, hi: int) -> str:
        return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(lo, hi)))

    def sentences(lo: int, hi: int) -> str:
        return " ".join(words(2, 18).capitalize() + draw.choice(["."] * 8 + ["?", "!", ".\n"]) for _ in range(draw.randint(lo, hi)))

    def hinted(hint: str) -> str:
        word = draw.choice(HINTS[hint].split())
        return draw.choice([f'class="{word}"', f'id="{word}"', f'class="box {word}-{words(1, 1)}"'])

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/{k}">{words(1, 4)}</a></li>' for k in range(draw.randint(2, 8))) + "</ul>"

    def table() -> str:
        cells = [[draw.choice([words(1, 3), str(draw.randint(1, 999)), sentences(1, 1)]) for _ in range(3)] for _ in range(draw.randint(1, 5))]
        return "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in cells) + "</table>"

    def wrap(hint: str, tag: str, inside: str) -> str:
        kind = draw.random()
        return f"<{tag}>{inside}</{tag}>" if kind < 0.4 else f"<{tag} {hinted(hint)}>{inside}</{tag}>" if kind < 0.6 else f"<div {hinted(hint)}>{inside}</div>"

    def loose(hint: str, low: int = 1, high: int = 3) -> str:
        inside = draw.choice([sentences(low, high), f"<p>{sentences(low, high)}</p>", f"<h3>{words(1, 4)}</h3><p>{sentences(low, high)}</p>", words(2, 8)])
        tag = draw.choice(["div", "section", "div"])
        return f"<{tag} {hinted(hint)}>{inside}</{tag}>"

    for _ in range(n):
        inside = [f"<h1>{draw.choice([words(2, 10), sentences(1, 1)])}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 12)):
            kind = draw.random()
            text = sentences(1, draw.choice([1, 3, 8]))
            inside.append(f"<p>{text}</p>" if kind < 0.55 else f"<p><b>{text}<br>" if kind < 0.65 else f"<h2>{words(1, 6)}</h2>" if kind < 0.75
                          else f"<ul><li>{text}</li><li>{words(2, 9)}</li></ul>" if kind < 0.8 else f"<blockquote>{text}</blockquote>" if kind < 0.84
                          else table() if kind < 0.9 else f"<pre>{words(1, 30)}</pre>" if kind < 0.95
                          else f"<figure><img src=x><figcaption>{draw.choice([text, words(2, 8)])}</figcaption></figure>")
        kind = draw.random()
        extra = [loose(draw.choice(["advert", "share", "notice", "side"])) for _ in range(draw.choice([0, 0, 1, 2]))]
        parts = [part.replace(">", " data-main>", 1) for part in inside]
        for part in extra:
            parts.insert(draw.randint(0, len(parts)), part)
        body = "".join(parts)
        article = (f"<article>{body}</article>" if kind < 0.35 else f"<main>{body}</main>" if kind < 0.5 else f"<div {hinted('body')}>{body}</div>" if kind < 0.7
                   else f"<div>{body}</div>" if kind < 0.8 else f'<div class="{words(1, 1)}"><div>{body}</div></div>' if kind < 0.85 else body)
        before = [wrap("menu", "nav", links()), wrap("top", "header", f"{words(1, 4)} <span>{sentences(1, 1)}</span>"), loose("notice"), loose("advert"), loose("menu")]
        comments = "".join(f"<{t}><b>{words(1, 2)}</b><p>{sentences(1, 4)}</p></{t}>" for t in [draw.choice(["div", "li", "article"])] * draw.randint(1, 5))
        after = [wrap("side", "aside", draw.choice([links(), f"<p>{sentences(1, 3)}</p>"])), f"<section {hinted('comment')}><h3>{words(1, 2)}</h3>{comments}</section>",
                 f"<form><label>{words(1, 3)}</label><p>{sentences(1, 2)}</p></form>", loose("advert"), loose("side"), loose("share")]
        foot = wrap("foot", "footer", draw.choice([f"&copy; {words(1, 3)} {sentences(1, 3)}", links() + sentences(1, 2), sentences(1, 3)]))
        yield "<html><body>" + "".join([*draw.sample(before, draw.randint(0, 4)), article, *draw.sample(after, draw.randint(0, 4)), foot]) + "</body></html>"


def train_main_text(pages: Sequence[str]) -> ChainModel:
    """Fit on pages whose main-text elements carry ``data-main``."""
    chains = [(measures(b), np.array([int(x.labelled) for x in b])) for b in map(blocks_of, pages) if b]
    return fit_chains(chains)


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    return train_main_text(list(labelled_pages()))


def main_text(html: str, model: ChainModel) -> str:
    """Main blocks of one page, joined by one space."""
    blocks = blocks_of(html)
    return " ".join(b.text for b, label in zip(blocks, model.decode(measures(blocks)), strict=True) if label)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None, id_columns: Sequence[str] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """The id columns, text and n_chars (code points) of every page.

    White space inside a block becomes one space. A page without main text, a
    null or an empty one has an empty text. One row for each input row; other
    columns are ignored. No shuffle.
    """
    model, width = model or default_model(), len(id_columns)
    rows = pages.select(*id_columns, F.col(html_column).cast("string").alias("_html"))
    names = [*id_columns, "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column(width)
            texts = [main_text(page or "", model) for lo, hi in slices(html) for page in html.slice(lo, hi - lo).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(texts, pa.string())], names=names)

    schema = T.StructType([*rows.schema.fields[:width], T.StructField("text", T.StringType())])
    return rows.mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))


def main_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
