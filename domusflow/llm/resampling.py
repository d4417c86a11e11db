"""Draw the documents that look most like a target text collection.

Importance resampling: a document is described by its runs of one to three
words, hashed into buckets. Each bucket's gain is the log of how much commoner
it is in the target than in the corpus, and a document's weight is the sum of
its gains. Gumbel noise, fixed by a seed and the doc_id, turns the highest
weights into a draw without replacement.

The last score that is still drawn is found by selection, not by sorting all
documents: every partition gives the median of its scores that are still open,
the median of those (weighted by how many are open) splits all open scores, and
at least a quarter of them falls away in each pass. Only what is drawn is sorted.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.llm.rows import one_by_one, whole_text
from domusflow.operators.ordering import numbered
from domusflow.session import cut_lineage

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BLOCK = 50_000
_LAST = (1 << 63) - 1

Key = tuple[int, int]


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of one to three words.

    A-Z are lower-cased; anything in ASCII but letters and digits separates
    words. Long texts are hashed in blocks of words, so only the words
    themselves are held."""
    words = _WORD.findall(text.encode().lower())
    found = []
    for at in range(0, len(words), _BLOCK):
        # Runs that begin in this block may end in the next one.
        runs = block = words[at : at + _BLOCK + LONGEST_RUN - 1]
        for length in range(1, LONGEST_RUN + 1):
            if length > 1:
                runs = [a + b" " + b for a, b in zip(runs, block[length - 1 :])]
            begin = runs[:_BLOCK]
            found.append(np.fromiter(map(crc32, begin), np.uint32, len(begin)) % BUCKETS)
    return len(words), np.concatenate(found) if found else np.zeros(0, np.uint32)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in one_by_one(batch.column(0)):
                total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(BUCKETS, np.int64)
    parts = texts.select(whole_text(texts)).mapInArrow(count, "bucket long, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln) of each bucket's share of the target over its share of
    the corpus, with one added to every count."""
    s_all, t_all = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths; a null doc_id counts as an empty one."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), one_by_one(batch.column(1))):
                n_words, buckets = feature_buckets(text)
                weight = int(gains[buckets].sum())
                rows.append((doc_id, n_words, len(buckets), weight, weight + noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def _split(cost: np.ndarray, ids: np.ndarray, at: Key | None) -> dict[str, int]:
    """Of one partition's keys: how many lie before and at a key, and the
    median of those before and after it."""
    order = np.lexsort((ids, cost))
    cost, ids = cost[order], ids[order]
    before = equal = 0
    if at is not None:
        low, high = np.searchsorted(cost, [at[0]]), np.searchsorted(cost, [at[0]], side="right")
        same = ids[low[0] : high[0]]
        before = int(low[0] + np.searchsorted(same, at[1]))
        equal = int(low[0] + np.searchsorted(same, at[1], side="right")) - before
    row = {"before": before, "equal": equal, "after": len(cost) - before - equal}
    for name, first, n in (("left", 0, row["before"]), ("right", before + equal, row["after"])):
        middle = first + (n - 1) // 2
        row |= {f"{name}_cost": int(cost[middle]) if n else 0, f"{name}_id": int(ids[middle]) if n else 0}
    return row


_SPLIT = ("before", "equal", "after", "left_cost", "left_id", "right_cost", "right_id")


def cutoff_key(keys: DataFrame, wanted: int) -> Key:
    """The key (cost, id) at place `wanted` (from 1) of all keys in order, by
    weighted median-of-medians selection; one row per partition reaches the
    driver in each pass."""

    def split_at(at: Key | None, low: Key | None, high: Key | None) -> list:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
            if parts:
                row = _split(*(np.concatenate(x) for x in zip(*parts)), at)
                yield pa.RecordBatch.from_pydict({k: [row[k]] for k in _SPLIT})

        left = keys
        if low:
            left = left.where((F.col("cost") >= low[0]) & ((F.col("cost") > low[0]) | (F.col("id") > low[1])))
        if high:
            left = left.where((F.col("cost") <= high[0]) & ((F.col("cost") < high[0]) | (F.col("id") < high[1])))
        return left.mapInArrow(task, ", ".join(f"{k} long" for k in _SPLIT)).collect()

    def weighted_median(parts: list, side: str, size: str) -> Key:
        medians = sorted((p[f"{side}_cost"], p[f"{side}_id"], p[size]) for p in parts if p[size])
        half, seen = sum(m[2] for m in medians) / 2, 0
        for cost, ident, n in medians:
            seen += n
            if seen >= half:
                return cost, ident
        raise ValueError("fewer keys than wanted")

    low = high = None
    pivot = weighted_median(split_at(None, None, None), "right", "after")
    while True:
        parts = split_at(pivot, low, high)
        before, equal = (sum(p[k] for p in parts) for k in ("before", "equal"))
        if wanted <= before:
            high, pivot = pivot, weighted_median(parts, "left", "before")
        elif wanted <= before + equal:
            return pivot
        else:
            wanted, low = wanted - before - equal, pivot
            pivot = weighted_median(parts, "right", "after")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_features, weight, score, rank and n_words of every document.

    Of the N documents with at least `least_words` words, the floor(percent * N
    / 100) of highest score are drawn and ranked from 1, ties to the smaller
    doc_id; the others have no rank. Null texts have no words and no features,
    and weight 0. A null doc_id comes last among ties; rows that repeat a doc_id
    and a score are ranked in no fixed order. An empty corpus gives no rows, an
    empty target treats all its buckets alike.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = cut_lineage(score_documents(docs, gains, seed), "importance-scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    wanted = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, unranked, "n_words")

    ident = F.coalesce("doc_id", F.lit(_LAST))
    cost, last = cutoff_key(scored.where(F.col("n_words") >= least_words).select((-F.col("score")).alias("cost"), ident.alias("id")), wanted)
    drawn: Column = (F.col("n_words") >= least_words) & ((F.col("score") > -cost) | ((F.col("score") == -cost) & (ident <= last)))
    ranked = numbered(scored.where(drawn), [F.desc("score"), ident])
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank, "n_words").unionAll(scored.where(~drawn).select(*columns, unranked, "n_words"))


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rows of `docs` that resample() drew, with all their columns."""
    chosen = ranks.where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["drawn_id"]), "left_semi")
