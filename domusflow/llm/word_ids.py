"""Token ids of whole texts by a tokenizer that works on single words.

For tokenizers whose description lower-cases texts, drops white space and marks
the end of each word. Words then never depend on their neighbours, so each
different word of a block of texts is encoded once. Words of Latin letters, the
great majority, skip the parts of the tokenizer that would leave them as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_END = "</w>"
#: Bytes of text encoded at a time; takes some five times as much memory.
BLOCK_BYTES = 32 << 20

# The tokenizer's own split pattern, for lower-case texts of ASCII characters
# and Latin letters up to U+024F.
_LETTERS = re.compile(r"[a-zß-öø-ɏ]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-z0-9ß-öø-ɏ]+")
_LATIN = re.compile(r"[!-~À-ɏ]+")


class WordIds:
    """Encodes texts as the tokenizer of this JSON description would."""

    def __init__(self, description: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_str(description)
        self.plain = Tokenizer.from_str(description)
        self.whole.encode_special_tokens = self.plain.encode_special_tokens = True
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for token, k in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode(self, texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        sizes = np.cumsum(np.asarray(pc.binary_length(texts), np.int64))
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + block_bytes)))
            yield from self._block(texts[at:stop])
            at = stop

    def _block(self, texts: pa.Array) -> Iterator[np.ndarray]:
        # Only at ASCII white space; the tokenizer sees to any other kind.
        words = pc.ascii_split_whitespace(texts)
        edges = np.asarray(words.offsets)
        coded = words.flatten().dictionary_encode()
        known = self._words(coded.dictionary.to_pylist())
        ids, size = np.frombuffer(b"".join(known), np.uint32), np.array([len(x) // 4 for x in known], np.int32)
        first, word = np.cumsum(size) - size, np.asarray(coded.indices)
        for a, b in zip(edges - edges[0], edges[1:] - edges[0]):
            own = word[a:b]
            n = size[own]
            yield ids[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def _words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as packed 32-bit integers."""
        letters, parts, others = set(), {}, []
        for k, word in enumerate(words):
            low = word.lower()
            if _LETTERS.fullmatch(low):
                letters.add(low)
            elif _LATIN.fullmatch(low):
                parts[k] = found = _PIECES.findall(low)
                letters.update(found)
            else:
                others.append(k)
        pieces = self._letters([p for p in letters if p.isalpha()])
        marks = [p for p in letters if not p.isalpha()]
        pieces.update(zip(marks, self._alone(marks)))
        rest = dict(zip(others, self._alone([words[k] for k in others])))
        return [b"".join([pieces[p] for p in parts[k]]) if k in parts else rest[k] if k in rest else pieces[w.lower()] for k, w in enumerate(words)]

    def _letters(self, pieces: list[str]) -> dict[str, bytes]:
        known = {}
        for at in range(0, len(pieces), 500):
            own = pieces[at : at + 500]
            ids = np.array(self.plain.encode(" ".join(own), add_special_tokens=False).ids, np.uint32)
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) != len(own):
                raise ValueError("the tokenizer doesn't mark the end of each word")
            packed, stops = ids.tobytes(), (4 * stops).tolist()
            known.update(zip(own, [packed[a:b] for a, b in zip([0, *stops], stops)]))
        return known

    def _alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
