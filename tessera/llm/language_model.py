"""Scoring texts with a Katz backoff model of word pairs.

A word's probability after the word before it comes from the pair's Good-Turing discounted count.  What
the discounts leave over goes to the words never seen after that word, in proportion to their own
discounted counts, by a backoff weight that makes each history's probabilities add up to 1.  Words never
seen at all share what the words' own discounts leave over.

Neither the counts nor the backoff weights are ever sent around whole.  Tokens meet by word, where the
word's and its pairs' counts are known.  Each word is also the next token's history, so its count there is
known too.  Only a backoff weight takes words from everywhere: what the pairs of a history add to it, and
the tokens that need it, meet by history.

Tokens travel as packed arrays, a bucket of words at a time.  A word too frequent for one bucket is
split by its histories.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import bounded, hash_words, mix, release_memory, text_buffer
from tessera.sources.tables import read_table

# About as many bytes of text, and as many tokens, as one bucket holds.
BUCKET_BYTES = 16 << 20
BUCKET_TOKENS = 3_000_000
# Text whose tokens are packed together.
PACK_BYTES = 16 << 20
# Counts above this are reliable and lose only a tenth of a count, so that no word becomes impossible.
RELIABLE, LEAST_DISCOUNT = 5, 0.1
END, START = np.uint64(0x9D39247E33776D41), np.uint64(0x2AF7398005AAA5C7)
# Histories are told apart by the upper 48 bits of their hashes.
HISTORY = np.uint64(0xFFFFFFFFFFFF0000)


@dataclass
class KatzModel:
    """What the training texts say of words; counts of single words and pairs are looked up where they lie."""

    tokens: int  # in the training texts, ends included
    words: int  # distinct ones
    texts: int
    word_counts: np.ndarray  # discounted counts of words seen 0 to RELIABLE times
    unseen: float  # probability of a word never seen
    frequent: np.ndarray  # words of more than BUCKET_TOKENS tokens, sorted
    frequent_counts: np.ndarray


def _discounted(counts: np.ndarray, low: np.ndarray) -> np.ndarray:
    return np.where(counts <= RELIABLE, low[np.minimum(counts, RELIABLE).astype(np.int64)], counts - LEAST_DISCOUNT)


def good_turing(seen: np.ndarray) -> np.ndarray:
    """Discounted counts for 0 to RELIABLE, from how many items were seen 1 to RELIABLE + 1 times.

    These are Katz's discounts.  Where a small corpus makes one of them useless, half a count is taken off.
    """
    out, k = np.zeros(RELIABLE + 1), RELIABLE
    for r in range(1, k + 1):
        n, above, once, last = seen[r - 1], seen[r], seen[0], seen[k]
        rest = (k + 1) * last / once if once else 1.0
        share = ((r + 1) * above / (r * n) - rest) / (1 - rest) if n and rest < 1 else 0.0
        out[r] = r * share if 0 < share < 1 else r - 0.5
    return out


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a batch, the history of each, and each text's number of tokens."""
    words, limits = hash_words(*text_buffer(batch.column(1)))
    n = np.diff(limits) + 1
    ends = np.cumsum(n) - 1
    tokens = np.full(int(n.sum()), END)
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[ends] = False
    tokens[is_word] = words
    before = np.concatenate([[START], tokens[:-1]])[: len(tokens)]
    before[ends[:-1] + 1] = START
    return tokens, before & HISTORY, n


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, or floating-point ones, in few bytes."""
    if numbers.dtype.kind != "f":
        numbers = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    data = numbers.tobytes()
    return numbers.dtype.char.encode() + len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    numbers = np.frombuffer(pa.decompress(data[9:], int.from_bytes(data[1:9], "little"), "zstd"), chr(data[0]))
    return numbers if numbers.dtype.kind == "f" else numbers.astype(np.int64)


def _pack_histories(histories: np.ndarray) -> bytes:
    return np.ascontiguousarray(histories.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack_histories(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _limits(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.append(np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])[: len(sorted_keys)]), len(sorted_keys))


_WORDS = "bucket long, words binary, counts binary"


def _count_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, size=PACK_BYTES):
        batch = batch.filter(batch.column(2))
        words, counts = np.unique(_tokens(batch)[0], return_counts=True)
        bucket = words % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = _limits(bucket[order])
        parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        yield _batch([(int(bucket[p[0]]), words[p].tobytes(), _pack(counts[p])) for p in parts], _WORDS)


def _levels(counts: np.ndarray) -> list[int]:
    """How many items were seen 1 to RELIABLE + 1 times."""
    return np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2].tolist()


_STATISTICS = "levels array<long>, totals array<long>, frequent array<long>, counts array<long>"


def _sum_up(table: pa.Table) -> pa.Table:
    words, place = np.unique(np.concatenate([np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([_unpack(c) for c in table["counts"].to_pylist()])).astype(np.int64)
    often = counts > BUCKET_TOKENS
    totals = [int(counts.sum()), len(words), int(counts[words == END].sum())]
    return pa.Table.from_batches([_batch([(_levels(counts), totals, words[often].view(np.int64).tolist(), counts[often].tolist())], _STATISTICS)])


def fit_words(docs: DataFrame, buckets: int) -> KatzModel:
    """Word statistics of the rows of ``docs`` (doc_id, text, train) that are to be learnt from.

    The driver gets one row per bucket, with the frequent words, of which there is at most one in
    BUCKET_TOKENS tokens.
    """
    rows = docs.mapInArrow(partial(_count_words, buckets=buckets), _WORDS).groupBy("bucket").applyInArrow(lambda t: _sum_up(t), _STATISTICS).collect()
    levels = np.sum([r.levels for r in rows], axis=0) if rows else np.zeros(RELIABLE + 1)
    n, distinct, texts = np.sum([r.totals for r in rows], axis=0).tolist() if rows else (0, 0, 0)
    low, few = good_turing(levels), levels[:RELIABLE]
    unseen = (few @ (np.arange(1, RELIABLE + 1) - low[1:]) + LEAST_DISCOUNT * (distinct - few.sum())) / n if n else 1.0
    frequent = np.array([w for r in rows for w in r.frequent], np.int64).view(np.uint64)
    order = np.argsort(frequent)
    return KatzModel(n, distinct, texts, low, unseen, frequent[order], np.array([c for r in rows for c in r.counts], np.int64)[order])


_PACKED = "bucket long, batch long, doc_ids array<long>, words binary, pairs binary, histories binary, tokens binary, texts binary"


def _pack_texts(batches: Iterator[pa.RecordBatch], buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per batch and bucket its words, the number of pairs of each, their histories, their numbers of tokens and each token's text.

    A text's number is doubled, plus 1 if it is to be learnt from.  The batch's first row also lists doc_ids.
    """
    for batch in bounded(batches, size=PACK_BYTES):
        if not batch.num_rows:
            continue
        tokens, history, n = _tokens(batch)
        text = np.repeat(2 * np.arange(len(n)) + batch.column(2).to_numpy(zero_copy_only=False), n).astype(np.uint32)
        bucket = tokens % np.uint64(buckets)
        if len(frequent):
            split = frequent[np.searchsorted(frequent, tokens) % len(frequent)] == tokens
            bucket[split] = mix(tokens[split] + history[split]) % np.uint64(buckets)
        order = np.lexsort((history, tokens, bucket))
        tokens, history, text, bucket = tokens[order], history[order], text[order], bucket[order]
        cuts = _limits(bucket)
        rows, ids = [], batch.column(0).to_pylist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            words = _limits(tokens[a:b])
            pairs = np.union1d(words, _limits(history[a:b]))
            rows.append((
                int(bucket[a]), batch.column(3)[0].as_py(), ids, tokens[a:b][words[:-1]].tobytes(), _pack(np.diff(np.searchsorted(pairs, words))),
                _pack_histories(history[a:b][pairs[:-1]]), _pack(np.diff(pairs)), _pack(text[a:b]),
            ))
            ids = None
        yield _batch(rows, _PACKED)


@dataclass
class _Bucket:
    """A bucket's tokens with their counts; an entry is one pair in one batch."""

    words: np.ndarray
    word: np.ndarray  # per entry, its place in ``words``
    history: np.ndarray  # per entry
    first: np.ndarray  # one entry of each distinct pair
    counts: np.ndarray  # per distinct pair, in the training texts
    count: np.ndarray  # the same per entry
    of_word: np.ndarray  # per word, its tokens here in the training texts
    entry: np.ndarray  # per token
    texts: list[np.ndarray]  # per row, each token's


def _count(table: pa.Table) -> _Bucket:
    release_memory()  # of the bucket before
    column = lambda name, read: [read(x) for x in table[name].to_pylist()]
    words, place = np.unique(np.concatenate(column("words", lambda x: np.frombuffer(x, np.uint64))), return_inverse=True)
    word = np.repeat(place, np.concatenate(column("pairs", _unpack)))
    history = np.concatenate(column("histories", _unpack_histories))
    entry = np.repeat(np.arange(len(word), dtype=np.int32), np.concatenate(column("tokens", _unpack)))
    texts = column("texts", _unpack)
    learnt = np.bincount(entry, np.concatenate(texts) & 1, len(word))
    _, first, pair = np.unique(mix(words[word] + mix(history)), return_index=True, return_inverse=True)
    counts = np.bincount(pair, learnt).astype(np.int64)
    return _Bucket(words, word, history, first, counts, counts[pair], np.bincount(word, learnt).astype(np.int64), entry, texts)


def _pair_levels(table: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_batch([(_levels(_count(table).counts),)], "levels array<long>")])


# Rows for a batch of texts (target below 0) have its sums per text; those for histories, what pairs add to them and who asks for them.
_PARTS = (
    "target long, batch long, doc_ids array<long>, texts binary, n binary, known binary, base binary, score binary, "
    "histories binary, lost binary, taken binary, asked binary, batches binary"
)


def _parts_of(history: np.ndarray, model: KatzModel) -> np.ndarray:
    """Over how many targets the texts that ask for each history are spread."""
    parts = np.ones(len(history), np.int64)
    if len(model.frequent):
        at = np.searchsorted(model.frequent & HISTORY, history) % len(model.frequent)
        parts += np.where(model.frequent[at] & HISTORY == history, model.frequent_counts[at] // BUCKET_TOKENS, 0)
    return parts


def _score_bucket(table: pa.Table, model: KatzModel, buckets: int) -> pa.Table:
    """What one bucket's tokens add to each text, all but the backoff weights, and what its pairs add to those."""
    low = good_turing(np.array(table["levels"][0].as_py(), float))
    b = _count(table)
    of_word = b.of_word
    if len(model.frequent):  # these are split over buckets, so this one has only some of their tokens
        at = np.searchsorted(model.frequent, b.words) % len(model.frequent)
        of_word = np.where(model.frequent[at] == b.words, model.frequent_counts[at], of_word)
    own = np.where(of_word > 0, _discounted(of_word, model.word_counts) / max(model.tokens, 1), model.unseen)
    # A word is the history of the token after it, whose probability has the word's count below the line.
    below = np.where(b.words == END, 0, np.log10(np.maximum(of_word, 1)))
    score = np.log10(np.where(b.count > 0, _discounted(b.count, low), own[b.word])) - below[b.word]
    base = np.log10((of_word + 1) / (model.tokens + model.words + 1))

    batches, ids = table["batch"].to_pylist(), table["doc_ids"].to_pylist()
    row = np.repeat(np.arange(len(batches)), [len(t) for t in b.texts])
    text = np.concatenate(b.texts) >> 1
    places, to = np.unique(row << 32 | text, return_inverse=True)
    word = b.word[b.entry]
    n, known, base, score = (np.bincount(to, v) for v in (None, of_word[word] > 0, base[word], score[b.entry]))
    cuts = np.searchsorted(places, np.arange(len(batches) + 1) << 32)
    out = [
        (-1 - batch, batch, i, _pack(places[x:y] & 0xFFFFFFFF), _pack(n[x:y]), _pack(known[x:y].astype(np.int64)), _pack(base[x:y]), _pack(score[x:y]), *[None] * 5)
        for batch, i, x, y in zip(batches, ids, cuts[:-1], cuts[1:])
    ]

    seen = b.first[b.counts > 0]
    history, at = np.unique(b.history[seen], return_inverse=True)
    lost = np.bincount(at, b.count[seen] - _discounted(b.count[seen], low), len(history))
    taken = np.bincount(at, own[b.word[seen]], len(history))
    parts = _parts_of(history, model)
    copy = np.repeat(np.arange(len(history)), parts)
    part = np.arange(len(copy)) - np.repeat(np.cumsum(parts) - parts, parts)
    asking = np.flatnonzero(b.count[b.entry] == 0)
    asked = b.history[b.entry[asking]]
    target = lambda history, part: (mix(history + part.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    given, wanted = target(history[copy], part), target(asked, text[asking] % _parts_of(asked, model))
    by_given, by_wanted = np.argsort(given, kind="stable"), np.argsort(wanted, kind="stable")
    targets = np.union1d(given, wanted)
    limits = [np.searchsorted(x, np.append(targets, buckets)) for x in (given[by_given], wanted[by_wanted])]
    batches = np.array(batches, np.int64)
    for i, t in enumerate(targets.tolist()):
        g, w = copy[by_given[limits[0][i] : limits[0][i + 1]]], by_wanted[limits[1][i] : limits[1][i + 1]]
        out.append((
            t, None, None, _pack(text[asking[w]]), *[None] * 4, _pack_histories(history[g]), _pack(lost[g]), _pack(taken[g]),
            _pack_histories(asked[w]), _pack(batches[row[asking[w]]]),
        ))
    return pa.Table.from_batches([_batch(out, _PARTS)])


_SUMS = "batch long, doc_ids array<long>, texts binary, n binary, known binary, base binary, score binary"


def _add_up(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Texts and their sums over all rows, added in a fixed order, so that a rerun agrees to the last digit."""
    text, *values = (np.concatenate([_unpack(r[c]) for r in rows]) for c in ("texts", "n", "known", "base", "score"))
    order = np.lexsort((values[3], values[2], text))
    texts, at = np.unique(text[order], return_inverse=True)
    return texts, *(np.bincount(at, v[order]) for v in values)


def _meet(table: pa.Table) -> pa.Table:
    """Sums per text of a batch, or of the backoff weights that texts ask for."""
    if table["target"][0].as_py() < 0:
        rows = table.to_pylist()
        ids = next(r["doc_ids"] for r in rows if r["doc_ids"] is not None)
        texts, n, known, base, score = _add_up(rows)
        sums = _pack(texts), _pack(n.astype(np.int64)), _pack(known.astype(np.int64)), _pack(base), _pack(score)
        return pa.Table.from_batches([_batch([(rows[0]["batch"], ids, *sums)], _SUMS)])
    column = lambda name, read: np.concatenate([read(x) for x in table[name].to_pylist()])
    history, lost, taken = column("histories", _unpack_histories), column("lost", _unpack), column("taken", _unpack)
    order = np.lexsort((taken, lost, history))
    history, at = np.unique(history[order], return_inverse=True)
    weights = np.log10(np.bincount(at, lost[order]) / (1 - np.bincount(at, taken[order])))
    asked, batch, text = column("asked", _unpack_histories), column("batches", _unpack), column("texts", _unpack)
    at = np.searchsorted(history, asked)
    found = np.append(history, 0)[at] == asked  # a history never seen leaves everything to the words' own counts
    found &= at < len(history)
    batch, text, score = batch[found], text[found], weights[at[found]]
    order = np.lexsort((score, text, batch))
    batch, text, score = batch[order], text[order], score[order]
    cuts, out = _limits(batch), []
    for a, b in zip(cuts[:-1], cuts[1:]):
        texts, at = np.unique(text[a:b], return_inverse=True)
        none = _pack(np.zeros(len(texts), np.int64))
        out.append((int(batch[a]), None, _pack(texts), none, none, _pack(np.zeros(len(texts))), _pack(np.bincount(at, score[a:b]))))
    return pa.Table.from_batches([_batch(out, _SUMS)])


SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _finish(table: pa.Table, texts: int) -> pa.Table:
    rows = table.to_pylist()
    ids = next(r["doc_ids"] for r in rows if r["doc_ids"] is not None)
    _, n, known, base, score = _add_up(rows)
    score -= np.log10(max(texts, 1))  # the count of the first token's history
    columns = pa.array(ids, pa.int64()), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)
    return pa.table(columns, names=[f.split()[0] for f in SCORED.split(", ")])


def score_texts(docs: DataFrame) -> tuple[DataFrame, KatzModel]:
    """Log10 probabilities of all texts, under the model that those with ``train`` give.

    ``docs`` needs doc_id, text and train (null: false).  Words are runs of anything but ASCII white
    space, A-Z as a-z; a text ends in one more token.  Returns doc_id, n_tokens, n_known (tokens
    seen in training), base_score (from add-one word counts alone) and score, one row for each of
    ``docs``, and the model.  A null text is empty; rows that repeat a doc_id are scored each on their
    own.  Without training texts all scores are 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("train", F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    model = fit_words(docs, buckets)
    packed = docs.withColumn("batch", F.monotonically_increasing_id()).mapInArrow(partial(_pack_texts, buckets=buckets, frequent=model.frequent), _PACKED)
    packed = packed.repartition("bucket")  # read twice: for the pairs' discounts, and to apply them
    levels = packed.groupBy("bucket").applyInArrow(lambda bucket: _pair_levels(bucket), "levels array<long>")
    levels = levels.agg(F.array(*[F.sum(F.col("levels")[r]) for r in range(RELIABLE + 1)]).alias("levels"))
    parts = packed.crossJoin(F.broadcast(levels)).groupBy("bucket").applyInArrow(lambda bucket: _score_bucket(bucket, model, buckets), _PARTS)
    sums = parts.groupBy("target").applyInArrow(lambda target: _meet(target), _SUMS)
    return sums.groupBy("batch").applyInArrow(lambda batch: _finish(batch, model.texts), SCORED), model


def run_score_texts(spark: SparkSession, tables: str, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Scores of all ``documents``; those whose checksum of doc_id falls into the held-out fold teach the model nothing."""
    out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out
    docs = read_table(spark, tables, "documents").select("doc_id", "text", (~out).alias("train"))
    scores, model = score_texts(docs)
    return scores.select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
