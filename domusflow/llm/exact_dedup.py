"""Exact deduplication by Grace hashing.

Records are dealt to buckets by a hash of their content. Each bucket is read
into an open-addressing hash table (Python's dict) that compares complete
texts. Texts that no longer fit the table's memory are written to a spill table
in the shared checkpoint folder and dealt again by another hash, until every
bucket has fitted. Each deal makes as many buckets as the measured size of its
texts asks for, so few texts are dealt twice, however large the corpus. Before the first deal each task folds the copies it sees, so
a text that fills a third of the corpus sends one record per task.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domusflow.llm.rows import ascii_lower, packed, whole_text
from domusflow.session import cut_lineage

TABLE_BYTES = 64 << 20
#: What an entry of the table takes beside its text.
ENTRY_BYTES = 300

_ENTRY = pa.schema([("digest", pa.string()), ("text", pa.string()), ("top_id", pa.int64()), ("ties", pa.int64()), ("copies", pa.int64())])
_ENTRY_DDL = "digest string, text string, top_id long, ties long, copies long"


def _join(entry: list, top_id: int | None, ties: int, copies: int) -> None:
    """Fold one record into [largest id, rows having it, rows]."""
    if top_id == entry[0]:
        entry[1] += ties
    elif entry[0] is None or (top_id is not None and top_id > entry[0]):
        entry[0], entry[1] = top_id, ties
    entry[2] += copies


def _buckets(texts: DataFrame, table_bytes: int) -> int:
    """How many buckets leave each table half empty; 0 without texts."""
    size = texts.agg(F.sum(F.octet_length("text") + ENTRY_BYTES)).first()[0] or 0
    return -(-2 * size // table_bytes)


def _emit(table: dict[str, list], with_text: bool) -> Iterator[pa.RecordBatch]:
    items, held, out = iter(table.items()), 0, []
    for text, entry in items:
        out.append((hashlib.sha256(text.encode()).hexdigest(), text if with_text else None, *entry))
        held += len(text)
        if held > 8 << 20 or len(out) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ENTRY)], schema=_ENTRY)
            held, out = 0, []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ENTRY)], schema=_ENTRY)


def content_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per different text, A-Z lower-cased: `digest` (its SHA-256),
    `top_id` (largest doc_id), `ties` (rows that have that doc_id), `copies`."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, list] = {}
        held = 0
        for batch in batches:
            for text, doc_id in zip(pc.ascii_lower(batch.column(1)).to_pylist(), batch.column(0).to_pylist()):
                entry = table.get(text)
                if entry is None:
                    table[text], held = [doc_id, 1, 1], held + sys.getsizeof(text) + ENTRY_BYTES
                else:
                    _join(entry, doc_id, 1, 1)
            if held > table_bytes:
                yield from _emit(table, True)
                table, held = {}, 0
        yield from _emit(table, True)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, list] = {}
        held = 0
        for batch in batches:
            over = []
            for i, (text, *entry) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(1, 5)))):
                if text in table:
                    _join(table[text], *entry)
                elif held <= table_bytes:
                    table[text], held = entry, held + sys.getsizeof(text) + ENTRY_BYTES
                else:
                    over.append(i)
            if over:
                yield pa.RecordBatch.from_arrays(batch.take(pa.array(over)).columns, schema=_ENTRY)
        yield from _emit(table, False)

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
    spilled, buckets, done, level = texts.mapInArrow(combine, _ENTRY_DDL), _buckets(texts, table_bytes), None, 0
    while done is None or buckets:
        # A small table is still spread over all cores.
        dealt = spilled.repartition(max(buckets, docs.sparkSession.sparkContext.defaultParallelism), F.xxhash64("digest", F.lit(level)))
        table = cut_lineage(dealt.mapInArrow(build, _ENTRY_DDL), "exact-dedup")
        fitted = table.where("text is null").drop("text")
        done = fitted if done is None else done.unionAll(fitted)
        spilled, level = table.where("text is not null"), level + 1
        buckets = _buckets(spilled, table_bytes)
    return done


def _digest(docs: DataFrame):
    return F.sha2(ascii_lower(whole_text(docs)).cast("binary"), 256)


def mark_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id (the row that stays, the largest
    doc_id of its text), group_size, kept, text_sha256.

    Null and empty texts are copies of one another. If the doc_id that stays
    is repeated with the same text, or is null throughout, one of those rows
    is kept. An empty table gives no rows.
    """
    groups = content_groups(docs, table_bytes)
    keyed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), _digest(docs).alias("digest"))
    marked = keyed.join(groups, "digest").select(
        "doc_id", F.col("top_id").alias("keep_id"), F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("top_id")).alias("kept"), F.col("digest").alias("text_sha256"), "ties"
    )
    marked = cut_lineage(marked, "exact-dedup")
    tied = F.col("kept") & (F.col("ties") > 1)
    first = F.row_number().over(Window.partitionBy("text_sha256").orderBy("doc_id")) == 1
    return marked.where(~tied).unionAll(marked.where(tied).withColumn("kept", first)).drop("ties")


def drop_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents without their exact copies, all columns as they were."""
    groups = content_groups(docs, table_bytes)
    rows = packed(docs, id=docs["doc_id"].cast("long"), digest=_digest(docs))

    def staying(some: DataFrame) -> DataFrame:
        return rows.join(some, (rows["digest"] == some["digest"]) & rows["id"].eqNullSafe(some["top_id"])).select("row", rows["digest"])

    repeated = groups.where("ties > 1")
    kept = staying(groups.where("ties = 1"))
    if not repeated.isEmpty():
        kept = kept.unionAll(staying(repeated).dropDuplicates(["digest"]))
    return kept.select("row.*")
