"""Word shingles of documents, hashed in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from domusflow.llm.chunks import Chunk, Hashes
from domusflow.llm.passage_dedup import Words

SHINGLE = 5


def portions(texts: list[str], most_bytes: int = 2 << 20) -> Iterator[tuple[int, Chunk]]:
    """The lower-cased texts in portions of bounded size, each with
    the place of its first text."""
    first, held, data = 0, 0, []
    for k, text in enumerate(texts):
        data.append(text.lower().encode())
        held += len(data[-1])
        if held >= most_bytes or k + 1 == len(texts):
            yield first, Chunk([None] * len(data), np.array([len(t) for t in data], np.int64), b"".join(t + b"\n" for t in data))
            first, held, data = k + 1, 0, []


def shingle_hashes(chunk: Chunk, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, the place of each one's first word, and
    where each document's shingles begin (one more at the end). A document of
    fewer words than a shingle has one shingle of all its words; one without
    words has none."""
    words = Words(chunk)
    at, hashes = words.windows(size)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = words.bounds[short]
        at, hashes = np.concatenate([at, first]), np.concatenate([hashes, Hashes(words.hashes).of(first, words.bounds[short + 1])])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order]
    return hashes, at, np.searchsorted(at, words.bounds)
