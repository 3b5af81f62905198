"""Main text of HTML pages by a linear-chain conditional random field over text blocks.

A page is cut into blocks: stretches of text between tags that break lines.  Each block
is described by its ancestors' tags and class words, and by its text.  The model scores
these features and the change from one block to the next, and the best labelling of
the whole page (main text or not) is found by Viterbi decoding.  It is trained here, on
the labelled pages of :mod:`tessera.llm.labelled_pages`.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled_pages import labelled_pages
from tessera.llm.words import bounded
from tessera.sources.tables import read_table

# Text inside these never shows as prose.
_HIDDEN = "script|style|noscript|template|title|textarea|select|svg|iframe"
# A tag's attributes, whose quoted values may hold ">".
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?:[\s/]{_REST})?(?<=/)>|<({_HIDDEN})(?=[\s/>]){_REST}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({_REST})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


def blocks(page: str) -> Iterator[tuple[str, tuple[str, ...], float]]:
    """(text, ancestors, share of text in links) of each block with text, in page order.

    Ancestors are tag names and ``.words`` of their class, id and role.  Character
    references are decoded and white space becomes single spaces.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, at, in_link = 0, 0, 0
    around: dict[str, int] = {}  # names of the open elements, outermost first, and how many have each

    def take() -> tuple[str, tuple[str, ...], float] | None:
        text = " ".join(html.unescape("".join(parts)).split())
        return (text, tuple(around), min(1.0, linked / len(text))) if text else None

    def leave() -> str:
        name, names = stack.pop()
        for x in names:
            around[x] -= 1
            if not around[x]:
                del around[x]
        return name

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) if in_link else 0
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            in_link = max(0, in_link + (-1 if tag[2] else 1)) if name == "a" else in_link
            continue
        if done := take():
            yield done
        parts, linked, in_link = [], 0, 0
        if name in _VOID:
            continue
        if tag[2]:
            while name in around:
                if leave() == name:
                    break
        else:
            if stack and stack[-1][0] in _CLOSED_BY.get(name, ()):
                leave()
            words = " ".join("".join(m) for m in _NAMES.findall(tag[4])).lower() if tag[4] else ""
            stack.append((name, (name, *(f".{w}" for w in re.findall(r"[a-z]+", words)))))
            for x in stack[-1][1]:
                around[x] = around.get(x, 0) + 1
    parts.append(page[at:])
    if done := take():
        yield done


def features(text: str, ancestors: tuple[str, ...], links: float) -> list[str]:
    """Names of the features that hold for a block."""
    words = text.count(" ") + 1
    return [
        "always", *ancestors, f"in {ancestors[-1]}" if ancestors else "in nothing",
        f"words {min(6, words.bit_length())}", f"links {round(links * 3)}",
        "sentence" if text[-1] in ".!?:;\"'" else "no sentence", "sign" if text[0] in "©®&" else "no sign",
    ]


class PageModel:
    """Weights of features and of label changes; label 1 is main text."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, change: np.ndarray):
        self.names, self.weights, self.change = names, weights, change
        self.table = {n: tuple(weights[i]) for n, i in names.items()}

    def decode(self, page: list[tuple[str, tuple[str, ...], float]]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi."""
        (stay0, to1), (to0, stay1) = self.change.tolist()
        best, back = (0.0, 0.0), []
        for n, block in enumerate(page):
            known = [self.table[f] for f in features(*block) if f in self.table]
            zero, one = sum(w[0] for w in known), sum(w[1] for w in known)
            if n:
                from0, from1 = (best[0] + stay0, best[1] + to0), (best[0] + to1, best[1] + stay1)
                back.append((int(from0[1] > from0[0]), int(from1[1] > from1[0])))
                best = (max(from0) + zero, max(from1) + one)
            else:
                best = (zero, one)
        labels = [int(best[1] > best[0])] if page else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[tuple[list[list[str]], list[int]]], rounds: int = 300, rate: float = 0.3) -> PageModel:
    """Fit the field by gradient ascent on the likelihood, all pages side by side."""
    names = {n: i for i, n in enumerate(sorted({f for x, _ in pages for fs in x for f in fs}))}
    longest = max(len(y) for _, y in pages)
    x = np.zeros((len(pages), longest, len(names)))
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for p, (rows, labels) in enumerate(pages):
        y[p, : len(labels)], real[p, : len(labels)] = labels, True
        for t, row in enumerate(rows):
            x[p, t, [names[f] for f in row]] = 1
    truth, pair = np.eye(2)[y] * real[..., None], real[:, 1:, None, None]
    seen = (truth[:, :-1, :, None] * truth[:, 1:, None, :]).sum((0, 1))
    w, change = np.zeros((len(names), 2)), np.zeros((2, 2))
    square_w, square_c = np.full_like(w, 1e-6), np.full_like(change, 1e-6)
    for _ in range(rounds):
        score = x @ w
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + change, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
            s = longest - 1 - t
            step = np.logaddexp.reduce(change + (score[:, s + 1] + behind[:, s + 1])[:, None, :], axis=2)
            behind[:, s] = np.where(real[:, s + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        single = np.exp(ahead + behind - total) * real[..., None]
        both = ahead[:, :-1, :, None] + change + (score + behind)[:, 1:, None, :] - total[..., None]
        slope_w = np.einsum("ptf,ptl->fl", x, truth - single) - 0.05 * w
        slope_c = seen - (np.exp(np.where(pair, both, -np.inf))).sum((0, 1)) - 0.05 * change
        square_w, square_c = square_w + slope_w**2, square_c + slope_c**2
        w, change = w + rate * slope_w / np.sqrt(square_w), change + rate * slope_c / np.sqrt(square_c)
    return PageModel(names, w, change)


@lru_cache(maxsize=1)
def trained_model() -> PageModel:
    """The model fitted on the labelled pages."""
    pages = []
    for page in labelled_pages():
        found = [(text, tuple(a for a in ancestors if a != ".maintext"), links, ".maintext" in ancestors) for text, ancestors, links in blocks(page)]
        pages.append(([features(*b[:3]) for b in found], [int(b[3]) for b in found]))
    return train(pages)


def main_text(page: str | None, model: PageModel) -> str:
    """The main text of a page, its blocks joined by single spaces; empty if there is none."""
    found = list(blocks(page or ""))
    return " ".join(b[0] for b, label in zip(found, model.decode(found)) if label)


def _extract(batches: Iterator[pa.RecordBatch], model: PageModel) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, 2):
        texts = [main_text(page, model) for page in batch.column(2).to_pylist()]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of ``pages`` (page_id, url, html); a null page has an empty text.

    Rows are judged one by one, also where they repeat a page_id.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    rows = pages.mapInArrow(partial(_extract, model=model or trained_model()), "page_id long, url string, text string")
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def run_extract_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read_table(spark, tables, "pages"))
