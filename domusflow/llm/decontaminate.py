"""Find benchmark items that leaked into a corpus.

Windows as long as the items are fingerprinted (SimHash). An index over blocks
of the fingerprints' bits finds every item within the radius: with one block
more than the radius, one block must agree. Candidates are then compared
exactly, by the weighted Jaccard similarity of their shingles. Every window
that holds enough of an item's shingles to be similar is looked at, wherever it
starts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.rows import packed, whole_text
from domusflow.llm.shingles import SHINGLE, portions, shingle_hashes

#: Items that a task holds at a time; a larger benchmark takes more passes.
ITEMS_AT_ONCE = 20_000
RADIUS = 20
_U = np.uint64


def fingerprint(shingles: np.ndarray) -> int:
    """64-bit SimHash: each shingle votes on each bit, as often as it occurs."""
    votes = ((shingles[:, None] >> np.arange(64, dtype=_U)) & _U(1)).sum(axis=0)
    return int(((votes * 2 > len(shingles)).astype(_U) << np.arange(64, dtype=_U)).sum())


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    one, other = Counter(a.tolist()), Counter(b.tolist())
    return (one & other).total() / max(1, (one | other).total())


def promising(hits: np.ndarray, length: int, first: int, stop: int, least: float) -> np.ndarray:
    """Starts of all windows of one text that could reach the similarity `least`
    with an item of `length` shingles; hits: where the text has any of them;
    first, stop: where the text begins and ends."""
    starts = np.arange(max(first, hits[0] - length + 1), hits[-1] + 1)
    held = np.searchsorted(hits, starts + length) - np.searchsorted(hits, starts)
    return starts[held * (1 + least) >= least * (np.minimum(length, stop - starts) + length) - 1e-9]


class Items:
    """Benchmark items with their shingles and an index of their fingerprints."""

    def __init__(self, rows: list[tuple[int, str]], radius: int = RADIUS):
        self.radius, self.ids, self.shingles = radius, [r[0] for r in rows], []
        for _, chunk in portions([r[1] for r in rows]):
            hashes, _, bounds = shingle_hashes(chunk)
            self.shingles += [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        # Shorter items than a shingle would match ordinary phrases.
        lengths = [len(s) if len(r[1].split()) >= SHINGLE else 0 for s, r in zip(self.shingles, rows)]
        owner = np.repeat(np.arange(len(rows)), lengths)
        every = np.concatenate([s[:n] for s, n in zip(self.shingles, lengths)] + [np.zeros(0, _U)])
        order = np.argsort(every, kind="stable")
        self.every, self.owner, self.lengths = every[order], owner[order], np.array(lengths, np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(every >> _U(44)).astype(np.int64)] = True
        self.edges = np.linspace(0, 64, radius + 2).astype(int)
        self.prints = np.array([fingerprint(s) if n else 0 for s, n in zip(self.shingles, lengths)], _U)
        self.blocks: dict[tuple[int, int], list[int]] = {}
        for k in np.flatnonzero(lengths):
            for key in self._keys(int(self.prints[k])):
                self.blocks.setdefault(key, []).append(int(k))

    def _keys(self, fingerprint: int) -> Iterator[tuple[int, int]]:
        for b, (low, high) in enumerate(zip(self.edges, self.edges[1:])):
            yield b, fingerprint >> int(low) & ((1 << int(high - low)) - 1)

    def near(self, shingles: np.ndarray) -> np.ndarray:
        """All items whose fingerprint differs in at most `radius` bits."""
        own = fingerprint(shingles)
        found = np.unique(np.array([k for key in self._keys(own) for k in self.blocks.get(key, ())], np.int64))
        return found[np.bitwise_count(self.prints[found] ^ _U(own)) <= self.radius]

    def leaks(self, texts: list[str], least: float) -> Iterator[tuple[int, int, int, float]]:
        """Text, item, first word and similarity of each window of at least
        `least`; the best window of each text and item."""
        for first_text, chunk in portions(texts):
            hashes, _, bounds = shingle_hashes(chunk)
            hit = np.flatnonzero(self.maybe[(hashes >> _U(44)).astype(np.int64)])
            low, high = (np.searchsorted(self.every, hashes[hit], side) for side in ("left", "right"))
            hit, low, times = hit[high > low], low[high > low], (high - low)[high > low]
            entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            text = np.searchsorted(bounds, np.repeat(hit, times), "right") - 1
            # A place counts once for an item, however often the item has its shingle.
            places = np.unique((text * len(self.ids) + self.owner[entry]) * len(hashes) + np.repeat(hit, times))
            pairs, at = np.divmod(places, max(1, len(hashes)))
            edges = np.flatnonzero(np.diff(pairs, prepend=-1, append=-1))
            lengths = self.lengths[pairs[edges[:-1]] % max(1, len(self.ids))]
            windows: set[tuple[int, int, int]] = set()
            for e in np.flatnonzero(np.diff(edges) >= least * lengths - 1e-9):
                t, n = int(pairs[edges[e]]) // len(self.ids), int(lengths[e])
                windows.update((t, s, n) for s in promising(at[edges[e] : edges[e + 1]], n, bounds[t], bounds[t + 1], least).tolist())
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for t, s, n in sorted(windows):
                window = hashes[s : min(s + n, bounds[t + 1])]
                for k in self.near(window).tolist():
                    alike = similarity(window, self.shingles[k])
                    if alike >= least and alike > best.get((t, k), (0, 0))[0]:
                        best[t, k] = alike, s - int(bounds[t])
            for (t, k), (alike, s) in best.items():
                yield first_text + t, self.ids[k], s, alike


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    rows = benchmark.select(benchmark["item_id"].cast("long"), F.coalesce(benchmark["text"], F.lit(""))).toLocalIterator()
    for some in batched(rows, ITEMS_AT_ONCE):
        yield Items([tuple(r) for r in some])


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, item_id, first_word and similarity of every benchmark item that
    a document holds, at its best place. Null and empty texts hold none; items
    of fewer than five words are never found."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
    schema = "doc_id long, item_id long, first_word long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[t], *leak) for t, *leak in items.leaks(batch.column(1).to_pylist(), least)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "first_word", "similarity"])

        found = found.unionAll(texts.mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, all columns as they were."""
    rows = packed(docs, text=whole_text(docs))
    for items in _blocks(benchmark):
        rows = rows.where(_free_of(items, least)("text"))
    return rows.select("row.*")


def _free_of(items: Items, least: float):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        keep = np.ones(len(texts), bool)
        keep[[t for t, *_ in items.leaks(texts.tolist(), least)]] = False
        return pd.Series(keep)

    return clean
