"""Remove passages that repeat anywhere in the corpus, by fixed-block anchors.

Each document is cut into reference blocks that don't overlap, of just over
half the window length, so every window holds a whole block. The blocks' hashes
form an index, partitioned by hash. Every rolling run of words of that length
probes it. Only windows around a hit are then compared in full, which extends
hits to the maximal exact repeats.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from domusflow.llm.chunks import INVERSE, ODD, Chunk, Hashes, ask, bucket_bits, covered, distinct, mixed, powers, read_chunks, recurring, text_chunks

WINDOW = 35

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words:
    """The words of a chunk: a hash of each, and where documents begin."""

    def __init__(self, chunk: Chunk):
        space = _SPACE[np.frombuffer(chunk.data, np.uint8)]
        before = np.ones(len(space), bool)
        before[1:] = space[:-1]
        starts = np.flatnonzero(~space & before)
        codes = chunk.codes * ~space * powers(ODD, len(space))
        self.hashes = mixed(np.add.reduceat(codes, starts) * powers(INVERSE, len(space))[starts]) if len(starts) else codes[:0]
        self.bounds = np.searchsorted(starts, np.concatenate([[0], chunk.ends + 1]))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of `length` words of one document."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        hashes = Hashes(self.hashes).windows(length)
        inside = np.flatnonzero(np.arange(len(hashes)) + length <= last[: len(hashes)])
        return inside, hashes[inside]


def drop_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256, kept_text.

    A word goes if a window of `window` words that covers it also starts
    anywhere else, in the same document or another. Windows are judged on the
    input. Null and empty texts have no words; texts shorter than a window
    lose nothing. Repeated rows are copies of one another.
    """
    block = (window + 1) // 2

    def probes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = Words(chunk)
        at, hashes = words.windows(block)
        first = np.repeat(words.bounds[:-1], np.diff(words.bounds))[at]
        # 36 bits of hash are enough for a first look; hits are compared in full.
        keys, times, place = distinct(hashes >> np.uint64(28) << np.uint64(28))
        indexed = np.bincount(place, weights=(at - first) % block == 0, minlength=len(keys)) > 0
        return keys, (indexed + 2 * (times > 1)).astype(np.uint8), at, place

    def probe(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
        _, _, place = distinct(keys)
        indexed = np.bincount(place, weights=flags & 1) > 0
        return indexed[place] & (np.bincount(place, weights=1 + (flags > 1)) > 1)[place]

    def candidates(chunk: Chunk, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        _, _, at, place = probes(chunk)
        words = Words(chunk)
        hit = np.zeros(len(words.hashes) + 1, np.int64)
        hit[at[hits[place] > 0] + 1] = 1
        hit = np.cumsum(hit)
        at, hashes = words.windows(window)
        near = hit[at + window - block + 1] > hit[at]
        keys, times, place = distinct(hashes[near])
        return keys, (times > 1).astype(np.uint8), at[near], place

    def kept(chunk: Chunk, hits: np.ndarray, repeats: np.ndarray) -> pa.RecordBatch:
        _, _, at, place = candidates(chunk, hits)
        at = at[repeats[place] > 0]
        bounds = Words(chunk).bounds
        stays = ~covered(at, at + window, bounds[-1])
        texts, n_words = [], np.diff(bounds)
        for a, b, end, size in zip(bounds, bounds[1:], chunk.ends, chunk.sizes):
            words = chunk.data[end - size : end].split()
            texts.append(b" ".join(words if stays[a:b].all() else compress(words, stays[a:b])))
        removed = n_words - np.array([stays[a:b].sum() for a, b in zip(bounds, bounds[1:])], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk.doc_ids, pa.int64()), pa.array(n_words), pa.array(removed), pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )

    chunks = text_chunks(docs)
    bits = bucket_bits(chunks, 1.0)
    asked = ask(chunks, bits, lambda c: probes(c)[:2], probe, "1")
    asked = ask(asked, bits, lambda c, hits: candidates(c, hits)[:2], recurring, "2")
    return read_chunks(asked, kept, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
