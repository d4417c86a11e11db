"""Find the best of many keywords in a text, in one pass over its characters.

The keywords form an automaton (Aho and Corasick, 1975): its state is the
longest part of a keyword that the text read so far ends with, and each state
knows the best keyword that ends there. The automaton is a table of next states,
built once and carried in the plan as a literal, so the search is a JVM
expression that works alike in batch jobs and streams, for any number of keywords.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def numbers(values: Sequence[int]) -> Column:
    """A literal array of integers; as one text it stays a single node of the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


@dataclass(frozen=True)
class KeywordAutomaton:
    """next_state[state, symbol], the best rank that ends in each state, and
    each character's symbol by code point (0: in no keyword)."""

    next_state: np.ndarray
    best: np.ndarray
    symbols: np.ndarray

    @classmethod
    def build(cls, keywords: Sequence[tuple[str, int]]) -> KeywordAutomaton:
        """keywords: texts with their rank; the least rank is the best."""
        none = max((rank for _, rank in keywords), default=-1) + 1
        letters = sorted({ord(c) for word, _ in keywords for c in word})
        symbols = np.zeros(max(letters, default=0) + 1, np.int64)
        symbols[letters] = np.arange(1, len(letters) + 1)

        children, best = [{}], [none]
        for word, rank in keywords:
            state = 0
            for symbol in symbols[[ord(c) for c in word]].tolist() if word else ():
                if symbol not in children[state]:
                    children[state][symbol] = len(children)
                    children.append({})
                    best.append(none)
                state = children[state][symbol]
            best[state] = min(best[state], rank)

        # A state continues like its longest proper ending, but for its children.
        table = np.zeros((len(children), len(letters) + 1), np.int64)
        waiting = deque([(0, 0)])
        while waiting:
            state, ending = waiting.popleft()
            if state:
                table[state] = table[ending]
                best[state] = min(best[state], best[ending])
            for symbol, child in children[state].items():
                waiting.append((child, int(table[ending, symbol]) if state else 0))
                table[state, symbol] = child
        return cls(table, np.array(best), symbols)

    def best_rank(self, text: Column) -> Column:
        """The least rank of the keywords that `text` holds anywhere, even
        inside words; one more than the largest rank if it holds none."""
        width = self.next_state.shape[1]
        table, best, symbols = numbers(self.next_state.ravel().tolist()), numbers(self.best.tolist()), numbers(self.symbols.tolist())

        def read(found: Column, char: Column) -> Column:
            symbol = F.coalesce(F.get(symbols, F.ascii(char)), F.lit(0))
            state = F.get(table, found["state"] * width + symbol)
            # The rank of the state before, so that each state is looked up once.
            return F.struct(state.alias("state"), F.least(found["best"], F.get(best, found["state"])).alias("best"))

        start = F.struct(F.lit(0).alias("state"), F.lit(int(self.best[0])).alias("best"))
        return F.aggregate(F.split(text, ""), start, read, lambda found: F.least(found["best"], F.get(best, found["state"])))
