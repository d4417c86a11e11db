"""Find what repeats across a corpus without one shuffled row per position.

Documents are packed into chunks of about two megabytes, stored once in the
shared checkpoint folder. A chunk sends the sorted hashes of its passages to
hash buckets, as packed byte planes. Each bucket tells every chunk which of its
hashes occur elsewhere. A hash is sent once per chunk however often it occurs
there, so a passage found in a third of all documents sends a few bytes per
chunk. Nothing passes through the driver but the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.rows import whole_text
from domusflow.session import cut_lineage

CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20

_U = np.uint64
ODD, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=_U) | _U(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... base**(n-1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(1 << max(12, (n - 1).bit_length()), base, _U)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


class Hashes:
    """Hashes of any run of a sequence of 64-bit codes, in constant time each."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, _U)
        np.cumsum(codes * powers(ODD, len(codes)), out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * powers(INVERSE, len(self.sums))[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of each run of `length` codes."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * powers(INVERSE, n))


@dataclass
class Chunk:
    """Texts of some documents, joined; document k is data[ends[k] - sizes[k]:ends[k]],
    followed by a line feed."""

    doc_ids: list[int | None]
    sizes: np.ndarray
    data: bytes

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.sizes + 1) - 1

    @property
    def codes(self) -> np.ndarray:
        return BYTE_CODES[np.frombuffer(self.data, np.uint8)]


def text_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Store all whole texts as chunks; a null text is an empty one."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, ids, texts = TaskContext.get().partitionId() << 32, 0, [], []

        def chunk() -> pa.RecordBatch:
            data = zstandard.compress(b"".join(t + b"\n" for t in texts))
            return pa.RecordBatch.from_pydict({"chunk": [number], "doc_ids": pa.array([ids], pa.list_(pa.int64())), "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), "data": [data]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1]) + 1
                if held >= chunk_bytes:
                    yield chunk()
                    number, held, ids, texts = number + 1, 0, [], []
        if ids:
            yield chunk()

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
    return cut_lineage(rows.mapInArrow(pack, "chunk long, doc_ids array<long>, sizes array<long>, data binary"), "text-chunks")


def bucket_bits(chunks: DataFrame, bytes_sent: float) -> int:
    """How many leading hash bits name a bucket, so that buckets stay within
    memory at any corpus size; bytes_sent: per byte of text."""
    total = chunks.select(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)"))).first()[0] or 0
    return max(6, int(total * bytes_sent / BUCKET_BYTES).bit_length())


def _planes(x: np.ndarray) -> bytes:
    """The values' first bytes, then all second bytes, ...: sorted values
    then compress well."""
    return np.ascontiguousarray(x.astype(x.dtype.newbyteorder(">")).view(np.uint8).reshape(len(x), -1).T).tobytes()


def _unplanes(b: bytes, dtype: np.dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(width, -1).T).view(np.dtype(dtype).newbyteorder(">")).ravel().astype(dtype)


LETTERS = "bucket long, chunk long, keys binary, second binary"


def letters(number: int | None, keys: np.ndarray, second: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted keys and what goes with them, cut up by bucket; number: the
    chunk that wants an answer, if any."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=_U) << _U(64 - bits))
    edges = np.concatenate([[0], edges, [len(keys)]])
    rows = [(int(b), number, _planes(keys[edges[b] : edges[b + 1]]), _planes(second[edges[b] : edges[b + 1]])) for b in np.flatnonzero(np.diff(edges))]
    columns = zip(*rows) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["bucket", "chunk", "keys", "second"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Chunk, list[np.ndarray]]]:
    for batch in batches:
        for r in range(batch.num_rows):
            row = {n: batch.column(i)[r] for i, n in enumerate(batch.schema.names)}
            answers = [np.frombuffer(b"".join(x["answer"] for x in sorted(row[n].as_py() or [], key=lambda x: x["bucket"])), np.uint8) for n in row if n.startswith("answers")]
            yield row["chunk"].as_py(), Chunk(row["doc_ids"].as_py(), np.asarray(row["sizes"].values, np.int64), zstandard.decompress(row["data"].as_py())), answers


def ask(chunks: DataFrame, bits: int, send: Callable[..., tuple[np.ndarray, np.ndarray]], judge: Callable[[np.ndarray, np.ndarray], np.ndarray], name: str, more: DataFrame | None = None) -> DataFrame:
    """Let hash buckets answer for each chunk's hashes.

    send(chunk, *earlier answers) gives sorted 64-bit keys and a second column
    of the same length. judge(keys, second) sees those of all chunks in one
    bucket and gives a value for each. The chunks come back with the bytes of
    their answers, in the order of the keys, as the column answers_<name>.
    more: letters (see letters()) of no chunk, which judge() sees too.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk, answers in _read(batches):
            yield letters(number, *send(chunk, *answers), bits)

    def answer(table: pa.Table) -> pa.Table:
        keys = [_unplanes(k.as_py(), np.uint64) for k in table["keys"]]
        second = [_unplanes(s.as_py(), np.dtype(f"u{len(s.as_py()) // max(1, len(k))}")) for s, k in zip(table["second"], keys)]
        codes = judge(np.concatenate(keys), np.concatenate(second))
        codes = codes.astype(np.uint8) if codes.dtype == bool else codes
        cuts = np.cumsum([0] + [len(k) for k in keys])
        answers = [codes[a:b].tobytes() if number.is_valid else b"" for a, b, number in zip(cuts, cuts[1:], table["chunk"])]
        return pa.table({"bucket": table["bucket"], "chunk": table["chunk"], "answer": pa.array(answers, pa.binary())})

    asked = chunks.mapInArrow(post, LETTERS)
    asked = asked if more is None else asked.unionAll(more)
    answered = asked.groupBy("bucket").applyInArrow(answer, "bucket long, chunk long, answer binary")
    by_chunk = answered.where("chunk is not null").groupBy("chunk").agg(F.collect_list(F.struct("bucket", "answer")).alias(f"answers_{name}"))
    return chunks.join(cut_lineage(by_chunk, "chunk-answers"), "chunk", "left")


def read_chunks(chunks: DataFrame, result: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """One result batch per chunk: result(chunk, *answers)."""
    return chunks.mapInArrow(lambda batches: (result(chunk, *answers) for _, chunk, answers in _read(batches)), schema)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, how often each occurs, and for each given
    key its place among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    return ordered[starts], np.diff(np.append(starts, len(keys))), place


def recurring(keys: np.ndarray, many: np.ndarray) -> np.ndarray:
    """1 for each key that another chunk sent too, or that recurs in its own."""
    _, _, place = distinct(keys)
    return np.bincount(place, weights=1 + (many > 0))[place] > 1 if len(keys) else keys


def covered(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in any of the spans [start, stop)."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0
