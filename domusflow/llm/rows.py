"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(docs: DataFrame) -> Column:
    """The document's text; a null text counts as an empty one."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def fold(doc_id: Column, parts: int) -> Column:
    """A reproducible fold number of a document: crc32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The whole row as one column `row`, with only `columns` beside it, so
    that no column of the input can clash with a working column."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def to_batches(columns: dict[str, list], schema: pa.Schema, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Hand back Python columns in batches of bounded size."""
    n = len(next(iter(columns.values())))
    for at in range(0, n, rows):
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name][at : at + rows], f.type) for f in schema], schema=schema)


def one_by_one(column: pa.Array) -> Iterator:
    """A column's values, of which only one is a Python object at a time."""
    return (value.as_py() for value in column)
