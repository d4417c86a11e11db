"""How five document filters interact, in every order they could run in.

Each document fails some of the filters. Counting the documents by part of the
corpus and by the set of filters they fail gives a 2x2x2x2x2 table per part,
with one axis per filter. Whatever one wants to know about a step of any order
is then a contraction of that table which selects the documents that pass, that
fail, or all of them, along each axis. The texts are read once.

    A  fewer than 50 words
    B  under 65 different words in a hundred
    C  more than 5 capitals A-Z in a hundred characters
    D  holds one of # $ % & * |
    E  repeats the text of a document with a smaller doc_id
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.rows import one_by_one, whole_text
from domusflow.session import cut_lineage

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COPY = 1 << FILTERS.index("E")

# Along one axis of a table: the documents that pass, that fail, or all.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

_RESULT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failures(text: str) -> int:
    """The filters A to D that a whole text fails, as bits."""
    data = text.encode()
    words = data.split()  # at ASCII white space
    capitals = len(data) - len(data.translate(None, CAPITALS))
    marked = len(data.translate(None, MARKS)) < len(data)
    fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), marked)
    return sum(failed << k for k, failed in enumerate(fails))


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source), the filters failed, and the text's SHA-256."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails, digests = [], []
            for text in one_by_one(batch.column(2)):
                fails.append(failures(text))
                digests.append(hashlib.sha256(text.encode()).digest())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "part", "fails", "content"])

    part = F.coalesce(docs["source"].cast("string"), F.lit(""))
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), part.alias("part"), whole_text(docs).alias("text"))
    return rows.mapInArrow(judge, "doc_id long, part string, fails int, content binary")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part and set of failed filters.

    No text's copies meet in one task: all copies count as repeats first, then
    the one with the least doc_id of each text moves back.
    """
    marks = labels.select(labels["doc_id"].cast("long").alias("label_id"), (labels["quality"] == 1).alias("good"), (labels["toxic"] == 1).alias("toxic"))
    marks = marks.where("good or toxic").groupBy("label_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    rows = judged(docs)
    known = lambda name: F.coalesce(name, F.lit(False)).cast("int").alias(name)
    rows = cut_lineage(rows.join(marks, rows["doc_id"] == marks["label_id"], "left").select("doc_id", "part", "fails", "content", known("good"), known("toxic")), "judged-documents")

    def counted(frame: DataFrame, fails, sign: int) -> DataFrame:
        sums = [F.sum(F.lit(sign)).alias("n"), F.sum(F.lit(sign) * F.col("good")).alias("good"), F.sum(F.lit(sign) * F.col("toxic")).alias("toxic")]
        return frame.groupBy("part", fails.alias("fails")).agg(*sums)

    # A null doc_id is larger than any other.
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "fails", "good", "toxic")
    firsts = rows.groupBy("content").agg(F.min(row).alias("first")).select("first.*")
    firsts = cut_lineage(firsts.groupBy("part", "fails", "good", "toxic").count(), "first-documents")
    firsts = firsts.select("part", "fails", (F.col("good") * F.col("count")).alias("good"), (F.col("toxic") * F.col("count")).alias("toxic"), F.col("count").alias("n"))
    repeats = counted(rows, F.col("fails") + COPY, 1)
    cells = repeats.unionByName(firsts).unionByName(firsts.select("part", (F.col("fails") + COPY).alias("fails"), *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")]))
    return cells.groupBy("part", "fails").agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "good", "toxic")])


def contract(tables: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sum tables [..., a, b, c, d, e] under each choice [5 axes, 2]."""
    return np.einsum("...abcde,sa,sb,sc,sd,se->...s", tables, *choices.transpose(1, 0, 2))


def steps(tables: np.ndarray) -> dict[str, np.ndarray]:
    """What every step of every order does, from the tables of all, good and
    toxic documents [3, 2, 2, 2, 2, 2]; each figure lists ORDERS by steps."""
    runs = [(order[:k], order[k]) for order in ORDERS for k in range(len(FILTERS))]

    def select(own, earlier, others=ALL) -> np.ndarray:
        return np.array([[own if f == this else earlier if f in before else others for f in FILTERS] for before, this in runs])

    removed, good_lost, toxic_lost = contract(tables, select(FAIL, PASS))
    by_filter = np.zeros(len(FILTERS), np.int64)
    place = np.array([FILTERS.index(this) for _, this in runs])
    np.add.at(by_filter, place, removed)
    return {
        "kept": contract(tables[0], select(PASS, PASS)),
        "removed": removed,
        "redundant": contract(tables[0], select(FAIL, ALL)) - removed,
        "unique_fails": contract(tables[0], select(FAIL, PASS, PASS)),
        "good_lost": good_lost,
        "toxic_lost": toxic_lost,
        "shapley": by_filter[place],
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters, and step.

    part is the document's source (null: empty). A step's filter is that letter
    of filter_order. Within the part: kept (documents left after the step),
    removed (by it), redundant (fail its filter, but went earlier),
    unique_fails (fail its filter only), good_lost and toxic_lost (removed, with
    quality = 1 or toxic = 1 in a labels row), shapley (what the filter removes,
    summed over all orders). Null texts are empty. Of rows that repeat a text
    one passes E, that of the least doc_id. Of several labels of a document any
    counts. An empty table gives no rows.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tables = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for cell in cells:
                    tables[:, cell["fails"]] = cell["n"], cell["good"], cell["toxic"]
                # Bit 0 is A, so the axes come out last filter first.
                figures = steps(tables.reshape(3, *[2] * len(FILTERS)).transpose(0, 5, 4, 3, 2, 1))
                rows = len(ORDERS) * len(FILTERS)
                yield pa.RecordBatch.from_pydict({
                    "part": [part] * rows, "filter_order": np.repeat(ORDERS, len(FILTERS)).tolist(),
                    "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)), pa.int32()), **figures,
                })

    cells = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(audit, _RESULT)
