"""Byte-level BPE encoding and decoding.

The corpus' commonest words are encoded once, by Spark higher-order functions
that fold ranked merges over each word's bytes, with the ranks as one literal.
Every task then looks words up. A word outside that bounded vocabulary is
encoded where it is met, by the same ranks. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.llm.rows import whole_text

#: Splits a text into pieces that are encoded on their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = 1 << 16
LONGEST = 48
_SLOTS = 1 << 18

# A space between other white space belongs to a longer piece, so the text
# can't be cut there.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def read_ranks(docs: DataFrame, path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a base64 token and its rank a line."""
    lines = docs.sparkSession.read.text(path).collect()
    return {base64.b64decode(a): int(b) for a, b in (r["value"].split() for r in lines if r["value"])}


def at_spaces(text: str) -> list[str] | None:
    """The text cut before each space, without those spaces; no piece spans
    such a cut. None if the text has longer runs of white space around one."""
    return None if _INNER_SPACE.search(text) else text.split(" ")


def rank_slots(ranks: dict[bytes, int]) -> list[str]:
    """The rank map as a table in which each token has one of two places, by
    its crc32 or that of its reverse; an entry is the token in hex and its rank."""
    slots: list[tuple[bytes, int] | None] = [None] * _SLOTS
    for entry in ranks.items():
        place = crc32(entry[0]) % _SLOTS
        for _ in range(500):
            slots[place], entry = entry, slots[place]
            if entry is None:
                break
            one, other = crc32(entry[0]) % _SLOTS, crc32(entry[0] + b"~") % _SLOTS
            place = other if place == one else one
        else:
            raise ValueError("the rank table is too full")
    return [f"{e[0].hex().upper()}:{e[1]}" if e else "" for e in slots]


def merged(piece: Column, slots: Column) -> Column:
    """The token ids of a piece, by folding ranked merges over its bytes;
    slots: the rank table as an array."""

    def rank(part: Column) -> Column:
        start = F.concat(F.hex(part), F.lit(":"))
        one, other = (F.get(slots, (F.crc32(x) % _SLOTS).cast("int")) for x in (part, F.concat(part, F.lit(b"~"))))
        entry = F.when(F.startswith(one, start), one).when(F.startswith(other, start), other)
        return F.substring_index(entry, ":", -1).cast("int")

    def merge(parts: Column, _: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: rank(F.concat(F.get(parts, i - 1), F.get(parts, i))))

        def join_best(ranked: Column) -> Column:
            place = F.array_position(ranked, F.array_min(ranked)).cast("int")
            joined = F.concat(F.slice(parts, 1, place - 1), F.array(F.concat(F.get(parts, place - 1), F.get(parts, place))), F.slice(parts, place + 2, F.size(parts)))
            return F.when(F.array_min(ranked).isNotNull(), joined).otherwise(parts)

        return F.when(F.size(parts) > 1, F.get(F.transform(F.array(pairs), join_best), 0)).otherwise(parts)

    whole = F.encode(piece, "UTF-8")
    single = F.transform(F.sequence(F.lit(1), F.length(whole)), lambda i: F.substring(whole, i, F.lit(1)))
    folded = F.aggregate(F.sequence(F.lit(1), F.length(whole)), single, merge)
    return F.when(rank(whole).isNotNull(), F.array(rank(whole))).otherwise(F.transform(folded, rank))


def common_words(docs: DataFrame, ranks: dict[bytes, int], vocabulary: int = VOCABULARY) -> dict[str, list[int]]:
    """Token ids of the corpus' commonest words, each with its leading space;
    at most `vocabulary` of them, of at most LONGEST characters."""
    words = docs.select(F.explode(F.split(whole_text(docs), " ")).alias("word")).where(F.length("word") <= LONGEST)
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(vocabulary).select("word")
    # One row holds many words, so the literal becomes an array once for all of them.
    batches = common.groupBy((F.crc32(F.encode("word", "UTF-8")) % 192).alias("batch")).agg(F.collect_list("word").alias("words"))

    def encoded(word: Column, slots: Column) -> Column:
        pieces = F.regexp_extract_all(F.concat(F.lit(" "), word), F.lit("(?U)" + PATTERN), F.lit(0))
        return F.flatten(F.transform(pieces, lambda piece: merged(piece, slots)))

    literal = F.array(F.split(F.lit(",".join(rank_slots(ranks))), ","))
    ids = F.get(F.transform(literal, lambda slots: F.transform("words", lambda word: encoded(word, slots))), 0)
    return {word: ids for r in batches.select("words", ids.alias("ids")).toLocalIterator() for word, ids in zip(r["words"], r["ids"])}


def encode_corpus(docs: DataFrame, ranks: dict[bytes, int], vocabulary: int = VOCABULARY, with_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Gives doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded bytes), and with_ids the ids. Null and empty
    texts have no tokens. Strings that look like special tokens are plain text.
    """
    known = docs.sparkSession.sparkContext.broadcast(common_words(docs, ranks, vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        tokens = [b""] * (max(ranks.values(), default=0) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        words = Words(lambda word: encode(" " + word), known.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows: dict[str, list] = {"doc_id": batch.column(0)[at : at + 500].to_pylist(), "n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "ids": []}
                for text in batch.column(1)[at : at + 500].to_pylist():
                    cut = at_spaces(text)
                    if cut is None:
                        ids = encode(text)
                        decimals = ",".join(map(str, ids))
                    else:
                        found = [words[w] for w in cut[1:]]
                        first = encode(cut[0])
                        decimals = ",".join([*map(str, first), *[d for d, _ in found]])
                        ids = np.frombuffer(np.array(first, np.int32).tobytes() + b"".join([i for _, i in found]), np.int32).tolist()
                    rows["n_tokens"].append(len(ids))
                    rows["ids_sha256"].append(hashlib.sha256(decimals.encode()).hexdigest())
                    rows["decoded_sha256"].append(hashlib.sha256(b"".join(map(tokens.__getitem__, ids))).hexdigest())
                    if with_ids:
                        rows["ids"].append(np.array(ids, np.int32))
                if not with_ids:
                    del rows["ids"]
                yield pa.RecordBatch.from_pydict(rows, pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())] + [("ids", pa.list_(pa.int32()))] * with_ids))

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)


class Words(dict):
    """Ids of words after a space, as decimals and as packed integers. Unknown
    words are encoded when first met; the memory for them is bounded."""

    def __init__(self, encode: Callable[[str], list[int]], known: dict[str, list[int]], most: int = 400_000):
        self.encode, self.most = encode, most
        self.known = {word: self.packed(ids) for word, ids in known.items()}
        super().__init__(self.known)

    @staticmethod
    def packed(ids: list[int]) -> tuple[str, bytes]:
        return ",".join(map(str, ids)), np.array(ids, np.int32).tobytes()

    def __missing__(self, word: str) -> tuple[str, bytes]:
        if len(self) > self.most:
            self.clear()
            self.update(self.known)
        self[word] = value = self.packed(self.encode(word))
        return value
