"""Token-id files compressed by a Re-Pair grammar.

Documents are tokenised in doc_id order and written as shards. Within a shard,
frequent pairs of neighbouring ids are replaced by new symbols, again and again,
while that still shortens it. A shard stores its rules, the length each rule
expands to, and where each document begins, so one document can be decoded
without the rest. Pairs never span two documents.

Each different piece of a block of texts is encoded once. The tokenizer's split
into pieces is redone on arrays for words of Latin letters, digits and ASCII
marks; words with apostrophes or other characters are left to the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.byte_bpe import at_spaces
from domusflow.llm.rows import whole_text
from domusflow.session import cut_lineage

SHARD_TOKENS = 1 << 18
END = 2
#: Bytes of text whose words are encoded together, which bounds a task's memory.
BLOCK_BYTES = 32 << 20

# White space around a space makes a longer piece, so the text can't be cut there.
_INNER_SPACE = r"[\t-\r\x{85}\p{Z}] ([\t-\r\x{85}\p{Z}]|\z)"
_OUTER_SPACE = re.compile(r"(?<=\S) (?=\S)")

# Words that _pieces can split, and the kind of each of their bytes: white space,
# letter (each byte of one), digit or mark.
_EASY = r"\A[\t-\r -&(-~À-ÖØ-öø-ɏ]*\z"
_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(9, 14), 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2

# The letter by which byte-level vocabularies write each byte. Byte 0 parts pieces.
_LETTER = np.zeros(256, np.uint16)
_VISIBLE = np.array([*range(33, 127), *range(161, 173), *range(174, 256)])
_LETTER[_VISIBLE] = _VISIBLE
_LETTER[_LETTER == 0] = 256 + np.arange(256 - len(_VISIBLE))
_LETTER[0] = ord(" ")

_SHARD = pa.schema([("part", pa.int64()), ("before", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.binary()), ("rounds", pa.list_(pa.int64())), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
_SHARD_DDL = "part long, before long, tokens long, doc_ids array<long>, starts binary, rounds array<long>, rules binary, lengths binary, symbols binary"


def compress(ids: np.ndarray, starts: np.ndarray, least: int = 4) -> dict[str, np.ndarray]:
    """Replace pairs that occur at least `least` times until there are none.
    A rule takes three numbers, so it pays from the fourth replacement on.

    starts: where documents begin. Gives the symbols, the documents' starts
    among them, the rules (pairs of symbols), the length of each rule's
    expansion and the first symbol of each round (and one past the last)."""
    symbols, free = ids.astype(np.uint32), int(ids.max(initial=0)) + 1
    rules, lengths, rounds = [np.zeros((0, 2), np.uint32)], [np.zeros(0, np.uint32)], [free]
    size = np.ones(free, np.uint32)
    origin, last, look = np.arange(len(symbols), dtype=np.uint32), np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
    last[starts[starts > 0] - 1] = last[-1:] = True
    while True:
        at = np.flatnonzero(look & ~last)
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        # Only pairs in well-filled slots can be frequent; they alone are told apart.
        slot = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)
        maybe = np.flatnonzero((np.bincount(slot, minlength=1 << 18) >= least)[slot])
        coded = pa.array(pairs[maybe]).dictionary_encode()
        kinds, place = np.asarray(coded.dictionary), np.asarray(coded.indices)
        frequent = np.flatnonzero((np.bincount(place, minlength=len(kinds)) >= least)[place])
        at, place = at[maybe[frequent]], place[frequent]
        # The next round needs no others, but for the neighbours of new symbols.
        look = np.zeros(len(symbols), bool)
        look[at] = True
        # Of neighbouring pairs that overlap, every other one is replaced.
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        taken = np.flatnonzero((order - run) % 2 == 0)
        at, place = at[taken], place[taken]
        # Some of a pair's places may have gone to an overlapping pair.
        pays = np.bincount(place, minlength=len(kinds)) >= least
        paid = np.flatnonzero(pays[place])
        at, place = at[paid], place[paid]
        if not len(at):
            break
        pair = np.stack([kinds[pays] >> np.uint64(32), kinds[pays] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        symbols[at] = free + (np.cumsum(pays) - 1)[place]
        last[at] = last[at + 1]
        look[at] = look[at - 1] = True
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        stays = np.flatnonzero(stays)
        symbols, origin, last, look = symbols[stays], origin[stays], last[stays], look[stays]
        size = np.concatenate([size, size[pair[:, 0]] + size[pair[:, 1]]])
        rules.append(pair)
        lengths.append(size[free:])
        free += len(pair)
        rounds.append(free)
    return {"symbols": symbols, "starts": np.searchsorted(origin, starts), "rules": np.concatenate(rules), "lengths": np.concatenate(lengths), "rounds": np.array(rounds)}


def expand(symbols: np.ndarray, rules: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    """The ids that a run of symbols stands for, undoing the last round first."""
    for low in rounds[:-1][::-1]:
        made = symbols >= low
        left = np.cumsum(1 + made) - 1 - made
        pair = rules[symbols[made] - rounds[0]]
        symbols = np.repeat(symbols, 1 + made)
        symbols[left[made]], symbols[left[made] + 1] = pair[:, 0], pair[:, 1]
    return symbols


def encode_words(words: list[str], encode: Callable[[list[str]], list[bytes]], sizes: np.ndarray) -> Iterator[bytes]:
    """Each word's packed ids after a space. Words are encoded a hundred at a
    time, as one text that is cut again by the ids' sizes in bytes, unless
    white space at their edges would then run together."""
    for at in range(0, len(words), 20_000):
        groups = [words[k : k + 100] for k in range(at, min(at + 20_000, len(words)), 100)]
        texts = ["".join([" " + w for w in group]) for group in groups]
        for group, text, ids in zip(groups, texts, encode(texts)):
            if at_spaces(text) is None:
                yield from encode([" " + w for w in group])
                continue
            ends = np.cumsum([len(w.encode()) + 1 for w in group])
            cuts = 4 * (np.searchsorted(np.cumsum(sizes[np.frombuffer(ids, np.uint32)]), ends) + 1)
            yield from (ids[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist()))


def runs(ids: np.ndarray, size: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen runs of ids in turn, where size has the length of each run."""
    n = size[chosen]
    skipped = (np.cumsum(size) - size)[chosen] - np.cumsum(n) + n
    return ids[np.repeat(skipped, n) + np.arange(n.sum())]


class ByteIds:
    """Encodes texts as the byte-level tokenizer of this JSON description would."""

    def __init__(self, description: str):
        from tokenizers import Tokenizer, pre_tokenizers

        # A task has one core, and each further thread would keep memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(description)
        self.whole.encode_special_tokens = True
        self.bare = Tokenizer(self.whole.model)
        self.bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # The vocabulary writes each byte of a token as one character.
        vocabulary = self.whole.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        parts = json.loads(description)
        split = parts.get("pre_tokenizer") or {}
        usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
        self.splits_as_usual = usual and not parts.get("normalizer") and all(t["special"] for t in parts.get("added_tokens", []))

    def encode(self, texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        ends, at = np.cumsum(np.asarray(pc.binary_length(texts), np.int64)), 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + block_bytes)))
            yield from self._block(texts[at:stop])
            at = stop

    def _block(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = pc.split_pattern(texts, " ")
        odd = np.flatnonzero(pc.match_substring_regex(texts, _INNER_SPACE))
        if len(odd):
            order = np.arange(len(texts))
            order[odd] = len(texts) + np.arange(len(odd))
            words = pa.concat_arrays([words, pa.array([_OUTER_SPACE.split(t) for t in texts.take(pa.array(odd)).to_pylist()], words.type)]).take(pa.array(order))
        edges, words = np.asarray(words.offsets) - words.offsets[0].as_py(), words.flatten()
        heads = self._alone(words.take(pa.array(edges[:-1])).to_pylist())
        coded = words.dictionary_encode()
        ids, size = self._words(coded.dictionary)
        # No space stands before a text's first word, which is therefore one of its own.
        word = np.array(coded.indices)
        word[edges[:-1]] = len(size) + np.arange(len(heads))
        ids, size = np.concatenate([ids, np.frombuffer(b"".join(heads), np.uint32)]), np.concatenate([size, [len(x) // 4 for x in heads]]).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size[word])])[edges]
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + SHARD_TOKENS)) - 1)
            yield from np.split(runs(ids, size, word[edges[at] : edges[stop]]), ends[at + 1 : stop] - ends[at])
            at = stop

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each after a space, and how many each has."""
        easy = np.array(pc.match_substring_regex(words, _EASY)) if self.splits_as_usual else np.zeros(len(words), bool)
        ids, n = self._pieces(words.filter(pa.array(easy)))
        others = list(encode_words(words.filter(pa.array(~easy)).to_pylist(), self._alone, self.sizes))
        order = np.argsort(np.concatenate([np.flatnonzero(easy), np.flatnonzero(~easy)]))
        size = np.concatenate([n, [len(x) // 4 for x in others]]).astype(np.int64)
        return runs(np.concatenate([ids, np.frombuffer(b"".join(others), np.uint32)]), size, order), size[order]

    def _pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that match _EASY."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = pc.binary_join_element_wise("", words, " ")
        begins, raw = np.frombuffer(text.buffers()[1], np.int32)[: len(words) + 1], np.frombuffer(text.buffers()[2], np.uint8)
        raw = raw[: begins[-1]]
        kind = _KIND[raw]
        # A piece is a run of one kind, with a space before it if there is one.
        # Of white space before anything else, the last character stands apart.
        starts = np.ones(len(raw) + 1, bool)
        starts[1:-1] = (kind[1:] != kind[:-1]) & (raw[:-1] != ord(" "))
        starts[: len(raw) - 1] |= (kind[:-1] == 0) & (kind[1:] != 0)
        starts[begins] = True
        cuts = np.flatnonzero(starts).astype(np.int32)
        coded = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(raw)).dictionary_encode()
        pieces, ids = coded.dictionary, []
        groups = pa.ListArray.from_arrays(pa.array([*range(0, len(pieces), 10_000), len(pieces)], pa.int32()), pieces)
        for joined in pc.binary_join(groups, "\0"):
            letters = _LETTER[np.frombuffer(joined.as_buffer(), np.uint8)].astype("<u2").tobytes().decode("utf-16-le")
            ids.append(np.array(self.bare.encode_batch_fast([letters], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(ids)
        stops = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(pc.binary_length(pieces))) + 1
        size, piece = np.diff(stops, prepend=0), np.asarray(coded.indices)
        ends = np.concatenate([[0], np.cumsum(size[piece])])
        return runs(ids, size, piece), np.diff(ends[np.searchsorted(cuts, begins)])

    def _alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in self.whole.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def byte_ids(description: str) -> ByteIds:
    """A worker reads the tokenizer once for all its tasks."""
    return ByteIds(description)


def write_shards(docs: DataFrame, tokenizer_json: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Tokenise all whole texts and store them, in doc_id order, each followed
    by the id END. Null texts are empty; a null doc_id comes first; rows that
    repeat a doc_id stay next to one another. Gives the stored shards."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_ids(tokenizer_json), np.array([END], np.uint32)
        part, before, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def shard() -> pa.RecordBatch:
            starts = np.cumsum([0] + [len(x) + 1 for x in ids[:-1]])
            c = compress(np.concatenate([x for own in ids for x in (own, end)]), starts)
            row = {"part": part, "before": before, "tokens": held, "doc_ids": doc_ids, "rounds": c["rounds"]}
            row |= {"starts": c["starts"].astype(np.uint32).tobytes()} | {k: c[k].tobytes() for k in ("rules", "lengths", "symbols")}
            return pa.RecordBatch.from_pydict({f.name: [row[f.name]] for f in _SHARD}, _SHARD)

        for batch in batches:
            for doc_id, own in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids.append(own)
                doc_ids.append(doc_id)
                held += len(own) + 1
                if held >= shard_tokens:
                    yield shard()
                    before, held, doc_ids, ids = before + held, 0, [], []
        if doc_ids:
            yield shard()

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(shards, _SHARD_DDL), "token-shards")


def read_document(shard: dict, k: int) -> np.ndarray:
    """The ids of the k-th document of a shard, decoded alone."""
    starts, symbols = np.frombuffer(shard["starts"], np.uint32), np.frombuffer(shard["symbols"], np.uint32)
    stop = starts[k + 1] if k + 1 < len(starts) else len(symbols)
    return expand(symbols[starts[k] : stop], np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), np.array(shard["rounds"]))


def read_shards(shards: DataFrame) -> DataFrame:
    """Per document of stored shards: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 (of its ids as little-endian 32-bit
    integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, lengths = np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["lengths"], np.uint32)
                ids = expand(symbols, np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), np.array(row["rounds"])).astype("<u4")
                size = np.ones(len(symbols), np.int64)
                made = symbols >= row["rounds"][0]
                size[made] = lengths[symbols[made] - row["rounds"][0]]
                edges = np.concatenate([[0], np.cumsum(size)])[np.append(np.frombuffer(row["starts"], np.uint32), len(symbols))]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["offset"] + row["before"] + edges[:-1]), pa.array(np.diff(edges)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = sorted(shards.groupBy("part").agg(F.sum("tokens").alias("n")).collect(), key=lambda r: r["part"])
    offsets = np.cumsum([0] + [r["n"] for r in parts]).tolist()
    table = shards.sparkSession.createDataFrame([(r["part"], o) for r, o in zip(parts, offsets)], "part long, offset long")
    return shards.join(F.broadcast(table), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokenizer(docs: DataFrame, path: str) -> str:
    """The tokenizer's description, from any path that Spark can read."""
    return docs.sparkSession.read.text(path, wholetext=True).first()["value"]
