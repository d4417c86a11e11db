"""Near copies: a Jaccard join of word shingles through a MinHash LSH forest.

Every text gets one sorted prefix of MinHash values per tree. Prefixes start
at full depth and are shortened until texts as alike as the threshold meet in
some tree with the wanted recall. Texts that share a prefix are chained to one
of them, not paired with each other, and the connected ones are then compared
exactly, block against block. Equal texts are one node, however many copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.chunks import distinct, mixed
from domusflow.llm.components import components
from domusflow.llm.rows import packed, whole_text
from domusflow.llm.shingles import portions, shingle_hashes
from domusflow.session import cut_lineage

TREES, DEPTH, RECALL = 16, 8, 0.999
BLOCK = 512
_KEYS = np.random.default_rng(11).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def prefix_length(least: float, recall: float = RECALL) -> int:
    """The longest prefix with which a pair of similarity `least` shares some
    tree's prefix with probability `recall`."""
    return next((d for d in range(DEPTH, 0, -1) if 1 - (1 - least**d) ** TREES >= recall), 1)


def prefixes(hashes: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """Per text and tree, a hash of the first `depth` MinHash values."""
    least = np.zeros((TREES, len(bounds) - 1), np.uint64)
    for t in range(TREES):
        for d in range(depth):
            least[t] = mixed(least[t] + np.minimum.reduceat(hashes * _KEYS[t * DEPTH + d], bounds[:-1]))
    return least.T


def linked(shingles: list[np.ndarray], least: float) -> np.ndarray:
    """Which pairs of shingle sets have a Jaccard similarity of at least `least`."""
    n, sizes = len(shingles), np.array([len(s) for s in shingles])
    owner = np.repeat(np.arange(n), sizes)
    _, times, place = distinct(np.concatenate(shingles))
    shared = times > 1
    column = np.cumsum(shared) - 1
    owner, column = owner[shared[place]], column[place[shared[place]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((n, min(4096, int(shared.sum()) - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common >= least * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def near_copies(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(texts, documents): per different text its key, class_id and n_links;
    and the key of each document."""
    depth = prefix_length(least)
    keyed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.md5(whole_text(docs).cast("binary")).alias("key"), whole_text(docs).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, chunk in portions(batch.column(2).to_pylist()):
                hashes, _, bounds = shingle_hashes(chunk)
                full = np.flatnonzero(np.diff(bounds))
                rows: list[list[int]] = [[]] * len(chunk.sizes)
                if len(full):
                    for k, row in zip(full, prefixes(hashes, np.append(bounds[full], bounds[-1]), depth).view(np.int64)):
                        rows[k] = row
                part = batch.slice(first, len(rows))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "key", "prefixes"])

    signed = cut_lineage(keyed.mapInArrow(sign, "doc_id long, key string, prefixes array<long>"), "near-copies")
    texts = cut_lineage(signed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")), "near-copies")

    leaves = texts.select("key", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = leaves.groupBy("tree", "prefix").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    chained = leaves.join(shared, ["tree", "prefix"]).where("key != hub").select(F.col("key").alias("u"), F.col("hub").alias("v"))
    tied = components(chained)
    members = tied.unionAll(tied.select("root", "root").distinct())
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(blocks, "root").join(texts.select(F.col("key").alias("node"), "first_id", "copies"), "node")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sides = [F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")]
    compared = keyed.join(dealt, (keyed["key"] == dealt["node"]) & keyed["doc_id"].eqNullSafe(dealt["first_id"])).select("root", *sides, "own", "key", "copies", "text")

    def compare(table: pa.Table) -> pa.Table:
        rows = {r["key"]: r for r in table.select(["key", "own", "copies"]).to_pylist()}
        text = dict(zip(table["key"].to_pylist(), table["text"].to_pylist()))
        keys, shingles = sorted(rows), []
        for _, chunk in portions([text[k] for k in keys]):
            hashes, _, bounds = shingle_hashes(chunk)
            shingles += [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        own, copies = (np.array([rows[k][c] for k in keys]) for c in ("own", "copies"))
        links = linked(shingles, least)
        np.fill_diagonal(links, False)
        if table["a"][0] != table["b"][0]:
            links &= own[:, None] != own[None, :]
        root = np.arange(len(keys))
        while True:
            lower = np.minimum(root, np.where(links, root[None, :], len(keys)).min(axis=1, initial=len(keys)))
            if (lower == root).all():
                break
            root = lower
        return pa.table({"key": keys, "root": [keys[r] for r in root], "links": pa.array((links @ copies).astype(np.int64))})

    links = cut_lineage(compared.groupBy("root", "a", "b").applyInArrow(compare, "key string, root string, links long"), "near-copies")
    classes = components(links.where("key != root").select(F.col("key").alias("u"), F.col("root").alias("v")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = texts.select("key", "first_id", "copies").join(counts, "key", "left").join(classes.withColumnRenamed("node", "key"), "key", "left")
    named = named.select("key", "first_id", F.coalesce("root", "key").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    firsts = named.groupBy("class").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "key")).alias("first"))
    return named.join(firsts, "class").select("key", F.col("first.first_id").alias("class_id"), (F.col("first.key") == F.col("key")).alias("stays"), "n_links"), signed.select("doc_id", "key")


def mark_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of the documents
    that links connect it with), n_links (other documents that are at least
    `least` alike, equal texts included) and kept (its class is named for it).

    Null and empty texts are copies of one another and like nothing else. A
    text of fewer than five words is only like texts of the same words.
    """
    texts, documents = near_copies(docs, least)
    return documents.join(texts, "key").select("doc_id", "class_id", "n_links", (F.col("stays") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"))


def drop_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One document of each class, all columns as they were; of rows that
    repeat its doc_id and text, one stays."""
    texts, documents = near_copies(docs, least)
    staying = texts.where("stays").select("key", "class_id")
    times = documents.join(staying, "key").where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("key").agg(F.first("class_id").alias("class_id"), F.count("*").alias("n"))
    times = cut_lineage(times, "near-copies")
    rows = packed(docs, doc_id=docs["doc_id"].cast("long"), text_key=F.md5(whole_text(docs).cast("binary")))
    match = lambda some: rows.join(some, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("class_id"))).select("row", "key")
    kept, repeated = match(times.where("n = 1")), times.where("n > 1")
    if not repeated.isEmpty():
        kept = kept.unionAll(match(repeated).dropDuplicates(["key"]))
    return kept.select("row.*")
