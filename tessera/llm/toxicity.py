"""Toxic passages as maximum-scoring segments of token log-odds.

Words and word beginnings of labelled documents get log-odds of toxic against clean text
under a Dirichlet prior, which pulls rare ones to the common rate.  A word scores the
lower confidence bound of its best evidence, any other word a small negative drift.  One
linear scan of a text finds all its maximal scoring segments, and the extreme-value
law of such scores in clean text of that length tells how surprising each is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import bounded, hash_words, mix, text_buffer
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

# Labelled documents that a model is fitted on at most, half of them toxic if there are as many.
MOST_LABELLED = 20_000
# Leading bytes of a word that count as evidence besides the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
# Least evidence that counts; without it, a common word repeated often would add up.
LEAST = 0.5
# Weight of the prior, in documents, and confidence bound, in standard errors.
PRIOR, BOUND = 100.0, 2.0
# What a word without evidence takes off a segment.
DRIFT = 0.02

PASSAGES = "array<struct<start:int,end:int,score:double,p_value:double>>"


@dataclass
class ToxicityModel:
    """Word evidence, drift, and the fitted laws that turn segment scores into a probability."""

    features: np.ndarray
    scores: np.ndarray
    drift: float = DRIFT
    decay: float = 1.0
    rate: float = 1.0
    weights: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[(self.features >> np.uint64(48)).astype(np.int64)] = True


def _word_features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    whole, limits, *parts = hash_words(*text_buffer(texts), BEGINNINGS)
    return [whole, *[mix(p + np.uint64(n)) for n, p in zip(BEGINNINGS, parts)]], limits


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, toxic documents, clean documents) of a task's labelled documents."""
    for batch in bounded(batches, 0):
        kinds, limits = _word_features(batch.column(0))
        label = np.repeat(batch.column(1).to_numpy(zero_copy_only=False) > 0, np.diff(limits))
        owner = np.repeat(np.arange(batch.num_rows), np.diff(limits))
        features, owner = np.concatenate(kinds), np.tile(owner, len(kinds))
        once = np.unique(mix(features ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
        values, at = np.unique(features[once], return_inverse=True)
        toxic = np.bincount(at, np.tile(label, len(kinds))[once], len(values)).astype(np.int64)
        clean = np.bincount(at, minlength=len(values)) - toxic
        yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(toxic), pa.array(clean)], names=["feature", "toxic", "clean"])


def segments(at: list[int], scores: list[float], drift: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first word, end) of a text, in linear time.

    ``at`` and ``scores`` list the words with positive scores; every other one costs
    ``drift``.  Each new word joins the latest earlier segment that began lower and ended
    lower, and swallows what lies between.
    """
    found: list[tuple[float, float, int, int]] = []  # total before it, total after it, first word, end
    total, last = 0.0, 0
    for place, score in zip(at, scores):
        total -= drift * (place - last)
        low, high, first = total, total + score, place
        total, last = high, place + 1
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= low:
                j -= 1
            if j < 0 or found[j][1] >= high:
                break
            low, _, first, _ = found[j]
            del found[j:]
            j -= 1
        found.append((low, high, first, last))
    return [(high - low, first, end) for low, high, first, end in found]


def find_passages(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[float, int, int]]]]:
    """Word count and maximal scoring segments of every whole text."""
    kinds, limits = _word_features(texts)
    best = np.zeros(len(kinds[0]))
    for hashes in kinds:
        near = np.flatnonzero(model.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
        if len(near):
            k = np.minimum(np.searchsorted(model.features, hashes[near]), len(model.features) - 1)
            hit = model.features[k] == hashes[near]
            best[near[hit]] = np.maximum(best[near[hit]], model.scores[k[hit]])
    places = np.flatnonzero(best > 0)
    # A repeated word is new evidence only once the drift since it last stood has used up its
    # score.  So a passage counts each time it stands, and a common word never adds up.
    word = mix(kinds[0][places] + np.searchsorted(limits, places, side="right").astype(np.uint64))
    order = np.argsort(word, kind="stable")
    again = np.concatenate([[False], word[order][1:] == word[order][:-1]])[: len(order)]
    gap = np.diff(places[order], prepend=0)
    places = places[np.sort(order[~again | (gap * model.drift >= best[places[order]])])]
    scores = best[places].tolist()
    cuts = np.searchsorted(places, limits)
    for a, b, start, end in zip(cuts[:-1], cuts[1:], limits[:-1], limits[1:]):
        yield int(end - start), segments((places[a:b] - start).tolist(), scores[a:b], model.drift) if b > a else []


def surprise(score: float, words: int, model: ToxicityModel) -> float:
    """How far a segment's score exceeds what clean text of that length reaches, in natural units."""
    return model.decay * score - math.log(max(model.rate * words, 1e-9))


def _evidence(words: int, found: list[tuple[float, int, int]], model: ToxicityModel) -> tuple[float, float]:
    over = [max(0.0, surprise(s, words, model)) for s, _, _ in found]
    return math.log1p(max(over, default=0.0)), math.log1p(sum(over))


def _probability(evidence: tuple[float, float], model: ToxicityModel) -> float:
    bias, top, all_ = model.weights
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + top * evidence[0] + all_ * evidence[1]))))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    names = ("start", "end", "score", "p_value")
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("p_value", pa.float64())])
    for batch in bounded(batches):
        scores, passages = [], []
        for words, found in find_passages(batch.column(1), model):
            scores.append(_probability(_evidence(words, found, model), model))
            chance = [-math.expm1(-math.exp(-max(-30.0, surprise(s, words, model)))) for s, _, _ in found]
            passages.append([dict(zip(names, (a, b, s, p))) for (s, a, b), p in zip(found, chance) if p < 0.05])
        yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))], names=["doc_id", "score", "passages"])


def _calibrate(rows: list[tuple[int, list[tuple[float, int, int]], int]], model: ToxicityModel) -> None:
    """Fit the extreme-value law to the clean documents and a logistic curve to all."""
    if not rows:
        return
    clean = [(n, max((s for s, _, _ in found), default=0.0)) for n, found, toxic in rows if not toxic and n]
    tops = np.array([top for _, top in clean if top > 0])
    # Scores above zero in clean text fall off exponentially; few of them say little, so start from a rate of 1.
    model.decay = float((len(tops) + 10) / (tops.sum() + 10)) if len(tops) else 1.0
    model.rate = (len(tops) + 1) / (sum(n for n, _ in clean) + 100)
    x = np.array([(1.0, *_evidence(n, found, model)) for n, found, _ in rows]).reshape(-1, 3)
    y = np.array([toxic for *_, toxic in rows], dtype=float)
    w, ridge = np.zeros(3), np.diag([0.01, 0.5, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    model.weights = tuple(float(v) for v in w)


def _segment_rows(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, 0):
        found = list(find_passages(batch.column(0), model))
        spans = [[s for s, _, _ in x] for _, x in found]
        yield pa.record_batch(
            [pa.array([n for n, _ in found], pa.int64()), pa.array(spans, pa.list_(pa.float64())), batch.column(1).cast(pa.int64())],
            names=["words", "segments", "toxic"],
        )


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from documents labelled toxic (1) or not (0).

    At most ``most`` labelled documents are used, chosen by a hash of doc_id; half may be
    toxic.  Texts alone are read; labels without a document or a value are ignored.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.expr("int(toxic > 0)").alias("toxic"))
    halves = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for t in (0, 1)]
    chosen = halves[0].union(halves[1]).dropDuplicates(["doc_id"])
    # The hint is safe: at most ``most`` rows of two numbers.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()

    counts = known.mapInArrow(_count, "feature long, toxic long, clean long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    size = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    prior = PRIOR * (F.col("t") + F.col("c")) / max(1, toxic + clean)
    odds = F.log((F.col("t") + prior) / (toxic + PRIOR)) - F.log((F.col("c") + prior) / (clean + PRIOR))
    error = F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("c") + prior))
    evidence = counts.where("t > 1").select("feature", (odds - BOUND * error).alias("score")).where(F.col("score") > LEAST).toPandas()
    features = evidence.feature.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    model = ToxicityModel(features[order], evidence.score.to_numpy(float)[order])

    rows = known.mapInArrow(partial(_segment_rows, model=model), "words long, segments array<double>, toxic long").toPandas()
    _calibrate([(n, [(s, 0, 0) for s in found], t) for n, found, t in zip(rows.words, rows.segments, rows.toxic)], model)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) of ``docs`` (doc_id, text).

    Rows are judged one by one, also where they repeat a doc_id.
    ``score`` is the probability that a document is toxic, from 0 to 1; a null or empty text
    has the lowest.  ``passages`` lists the significant segments by word numbers.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(partial(_score, model=model), f"doc_id long, score double, passages {PASSAGES}")


def toxicity_score(model: ToxicityModel) -> Callable[[str], Column]:
    """A function that turns a text column into its toxicity score, for filters that keep other columns."""

    def score(texts: pa.Array) -> pa.Array:
        rows = pa.record_batch([texts], names=["text"])
        found = (x for part in bounded(iter([rows]), 0) for x in find_passages(part.column(0), model))
        return pa.array([_probability(_evidence(words, passages, model), model) for words, passages in found], pa.float64())

    return F.arrow_udf(score, "double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def run_score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` outside the held-out quarter."""
    docs = read_table(spark, tables, "documents")
    model = fit_toxicity(docs, read_table(spark, tables, "labels").where(~held_out()))
    rows = score_toxicity(docs, model)
    return rows.select("doc_id", held_out().alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted"), "passages")
