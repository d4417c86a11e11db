"""Remove byte strings that repeat anywhere, by a depth-limited radix sort.

Suffixes are ordered only through the first `length` bytes, by passes that each
look at one digit of them and hand on only the groups that are still mixed.
The first digit of a suffix is the rarest gram in its first `length` bytes (the
one of least hash) with its place there, so neighbouring suffixes share it and
are sorted as one run. A run whose digit occurs once is settled as unique, and
a run that another one equals in full is settled as repeated. The last pass
orders the suffixes of the mixed runs through all `length` bytes: its equal
groups are exactly the strings that repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from domusflow.llm.chunks import Chunk, Hashes, ask, bucket_bits, covered, distinct, mixed, read_chunks, recurring, text_chunks

LENGTH = 200
#: A chunk becomes some twenty arrays of eight bytes a position.
SUFFIX_CHUNK_BYTES = 3 << 18
_U = np.uint64
UNIQUE, REPEATED, EXAMPLE, MIXED = 0, 1, 2, 3


def _runs(chunk: Chunk, hashes: Hashes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last suffix of each run that shares a first digit, and the
    place of that gram. Suffixes with under `length` bytes left have no run."""
    grams = hashes.windows(gram)
    n, width = len(chunk.data) - length + 1, length - gram + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    least = (grams >> _U(32) << _U(32)) | np.arange(len(grams), dtype=_U)
    span = 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    place = (least[:n] & _U(0xFFFFFFFF)).astype(np.int64)
    ends = chunk.ends
    place[np.arange(n) + length > np.repeat(ends, chunk.sizes + 1)[:n]] = -1
    edges = np.flatnonzero(np.diff(place, prepend=-2, append=-2))
    first, last, at = edges[:-1], edges[1:] - 1, place[edges[:-1]]
    return first[at >= 0], last[at >= 0], at[at >= 0]


def sort_runs(digits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Settle runs by their first digit; the lowest bit of `runs` says that a
    chunk holds the run more than once."""
    many, whole = (runs & _U(1)).astype(np.int64), runs | _U(1)
    _, times, place = distinct(mixed(digits) ^ whole)
    held = np.bincount(place, weights=1 + many)[place]
    _, alike, group = distinct(digits)
    mixed_group = alike[group] > times[place]
    first = np.zeros(len(digits), bool)
    first[np.unique(place, return_index=True)[1]] = True
    return np.select([(held > 1) & mixed_group & first, held > 1, mixed_group], [EXAMPLE, REPEATED, MIXED], UNIQUE).astype(np.uint8)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = 64) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    A UTF-8 byte goes if a string of `length` bytes that covers it also starts
    anywhere else, in the same document or another. Strings are judged on the
    input and never cross documents. n_spans counts maximal removed runs. Null
    texts are empty; shorter texts than `length` lose nothing.
    """

    def digits(chunk: Chunk) -> tuple[np.ndarray, ...]:
        hashes = Hashes(chunk.codes)
        first, last, at = _runs(chunk, hashes, length, gram)
        # The least hashes are all small: mixed again, they fill all buckets alike.
        digit = mixed(hashes.of(at, at + gram))
        # Equal runs have equal bytes and the same place of the digit in them.
        whole = hashes.of(first, last + length) + (at - first).astype(_U) * _U(0x9E3779B97F4A7C15)
        _, times, place = distinct(mixed(digit) ^ (whole | _U(1)))
        example = np.unique(place, return_index=True)[1]
        order = example[np.argsort(digit[example], kind="stable")]
        rank = np.empty(len(order), np.int64)
        rank[place[order]] = np.arange(len(order))
        second = whole[order] >> _U(1) << _U(1) | (times[place[order]] > 1).astype(_U)
        return digit[order], second, first, last, rank[place], order

    def suffixes(chunk: Chunk, settled: np.ndarray) -> tuple[np.ndarray, ...]:
        _, _, first, last, rank, order = digits(chunk)
        state = settled[rank]
        # One example of a repeated run is enough to compare others with.
        shown = np.zeros(len(first), bool)
        shown[order] = True
        open_run = (state == MIXED) | ((state == EXAMPLE) & shown)
        counts = (last - first + 1)[open_run]
        at = np.repeat(first[open_run] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        keys, times, place = distinct(Hashes(chunk.codes).of(at, at + length))
        done = (state == REPEATED) | (state == EXAMPLE)
        return keys, (times > 1).astype(np.uint8), at, place, first[done], last[done]

    def kept(chunk: Chunk, settled: np.ndarray, repeats: np.ndarray) -> pa.RecordBatch:
        _, _, at, place, first, last = suffixes(chunk, settled)
        at = at[repeats[place] > 0]
        gone = covered(np.concatenate([first, at]), np.concatenate([last, at]) + length, len(chunk.data))
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        data, rows = np.frombuffer(chunk.data, np.uint8), []
        for doc_id, end, size in zip(chunk.doc_ids, chunk.ends, chunk.sizes):
            own = gone[end - size : end]
            rows.append((doc_id, size, int(own.sum()), int(begins[end - size : end].sum()), hashlib.sha256(data[end - size : end][~own]).hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "kept_sha256" else pa.int64()) for n, c in zip(names, zip(*rows))], names)

    chunks = text_chunks(docs, SUFFIX_CHUNK_BYTES)
    asked = ask(chunks, bucket_bits(chunks, 0.3), lambda c: digits(c)[:2], sort_runs, "1")
    asked = ask(asked, bucket_bits(chunks, 1.0), lambda c, s: suffixes(c, s)[:2], recurring, "2")
    return read_chunks(asked, kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
