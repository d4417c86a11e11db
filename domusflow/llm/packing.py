"""Pack tokenised documents into as few training sequences as possible.

Documents are dealt at random into groups of a bounded size. Each group packs
its pieces by best fit, longest first, and proves how good that is: dual
feasible functions give a number of sequences that no packing can beat. A group
that reaches its bound is settled, but for its emptiest sequence. Groups with a
gap put all their pieces up for exchange. What is open is dealt anew into fewer
groups and packed again, until one group holds it or a round saves nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.rows import whole_text
from domusflow.llm.word_ids import WordIds
from domusflow.session import cut_lineage

CAPACITY = 2048
GROUP_PIECES = 10_000
END = 0

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The token ids of every whole text and the id END, in pieces of `capacity`.

    Only longer documents are cut; their last piece may be shorter. Gives
    doc_id, piece, start (ids of the document before it), length, ids_crc32 (of
    its ids as little-endian 32-bit integers), and with_ids the ids. A null text
    has the id END alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordIds(tokenizer_json), np.array([END], "<u4")

        def hand_back(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(rows[0])]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, end], dtype="<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own)) + ((own.astype(np.int32),) if with_ids else ()))
                if len(rows) >= 2000:
                    yield hand_back(rows)
                    rows = []
            if rows:
                yield hand_back(rows)

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
    return texts.mapInArrow(cut, _PIECE + ", ids array<int>" * with_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence and its place there. Pieces go, longest first,
    where they leave the least room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of rooms: some sequence has room for r ids
    for i, n in zip((order := np.argsort(-lengths, kind="stable")).tolist(), lengths[order].tolist()):
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            into, room, made = made, capacity, made + 1
        sequence[i], offset[i] = into, capacity - room
        if left := room - n:
            with_room[left].append(into)
            rooms |= 1 << left
    return sequence, offset


def lower_bound(times: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can beat; times[n]: pieces of length n.

    A dual feasible function changes lengths so that whatever fits into one
    sequence still does; the sum of the changed lengths then bounds any packing.
    """
    size = np.arange(capacity + 1)
    # Pieces that leave under t free count in full, those under t not at all.
    above = lambda x: np.cumsum(x[::-1])[::-1]
    t = np.arange(capacity // 2 + 1)
    many, total = np.append(above(times), 0), np.append(above(times * size), 0)
    best = int((capacity * many[capacity - t + 1] + total[t] - total[capacity - t + 1]).max())
    bound = -(-best // capacity)
    # Lengths rounded to multiples of a k-th, unless they are exact ones.
    for k in range(1, 65):
        steps, rest = np.divmod((k + 1) * size, capacity)
        changed = int((times * np.where(rest == 0, k * size, steps * capacity)).sum())
        bound = max(bound, -(-changed // (k * capacity)))
    return bound


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id, offset (both from 0, gapless within a sequence) and
    certified (the piece's group needs no sequence more than its lower bound).

    `pieces` needs a column length from 1 to capacity. Repeated rows are packed
    as often as they stand; an empty table gives no rows.
    """

    def settle(turn: int):
        def group(table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy().astype(np.int64)
            sequence, offset = best_fit(lengths, capacity)
            filled = np.bincount(sequence, weights=lengths).astype(np.int64)
            certified = len(filled) == lower_bound(np.bincount(lengths, minlength=capacity + 1), capacity)
            emptiest = int(filled.argmin())
            is_open = (sequence == emptiest) & (filled[emptiest] < capacity) if certified else np.ones(len(sequence), bool)
            first = turn << 56 | table["_group"][0].as_py() << 20
            out = table.drop(["_group"])
            for name, values in (("sequence_id", first + sequence), ("offset", offset), ("certified", np.full(len(sequence), certified)), ("_open", is_open)):
                out = out.append_column(name, pa.array(values))
            return out

        return group

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, certified boolean, _open boolean"
    waiting, settled, turn, needed = pieces, [], 0, None
    while True:
        waiting = waiting if turn else cut_lineage(waiting, "token-pieces")
        groups = max(1, -(-waiting.count() // group_pieces))
        dealt = waiting.select(*pieces.columns, F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(groups)).alias("_group"))
        packed = cut_lineage(dealt.groupBy("_group").applyInArrow(settle(turn), schema), "packed-pieces")
        # Every sequence has one piece at offset 0.
        made, left_open = packed.where("offset = 0").agg(F.count("*"), F.count_if("_open")).first()
        if needed is not None and made >= needed:
            settled.append(waiting)
            break
        if groups == 1 or not left_open:
            settled.append(packed)
            break
        settled.append(packed.where("not _open"))
        waiting, needed, turn = packed.where("_open"), left_open, turn + 1
    return reduce(DataFrame.unionAll, settled).drop("_open")


def certificate(packed: DataFrame, capacity: int = CAPACITY) -> tuple[int, int]:
    """How many sequences a packing has, and how many any packing needs."""
    times = np.zeros(capacity + 1, np.int64)
    for row in packed.groupBy("length").count().collect():  # a row per length
        times[row["length"]] = row["count"]
    return packed.where("offset = 0").count(), lower_bound(times, capacity)
