"""Toxicity by a classifier chain.

Linear models predict the toxicity categories one after another. Each later
model also reads the probabilities of the earlier categories. It is trained
with out-of-fold probabilities, so it meets the same kind of input as when new
documents are scored. Features are the words of a document and their first
letters, so that inflected forms of an abusive word count too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.rows import packed, whole_text

#: A category of its own for documents with more abusive terms than most toxic ones.
CATEGORIES = ("intense", "toxic")
STEM_LENGTHS = (4, 5, 6)
SAMPLE_ROWS = 12_000
FEATURES = 1 << 21
_EDGES = ".,;:!?\"'()[]<>*#|-"


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself and its stems."""
    word = word.strip(_EDGES)
    if not word:
        return []
    parts = [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) >= n)]
    return [zlib.crc32(part.encode()) % FEATURES for part in parts]


def text_features(text: str) -> set[int]:
    """All features of a text, each once."""
    return {f for word in set(text.lower().split()) for f in word_features(word)}


def _train(x: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 2e-4) -> np.ndarray:
    """Logistic regression with an intercept, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    rate = 4 / max(1e-6, float(np.einsum("nk,nk->", x, x)) / len(x))
    w = previous = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - previous)
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        previous, w = w, ahead - rate * (x.T @ (p - y) / len(y) + decay * ahead)
    return w


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class Chain:
    """`columns`: the feature of each column; `weights`: one model per category."""

    columns: dict[int, int]
    weights: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        earlier = np.zeros((len(x), 0), np.float32)
        for w in self.weights:
            earlier = np.hstack([earlier, _predict(np.hstack([x, earlier]), w)[:, None]])
        return earlier


def train_chain(x: np.ndarray, targets: list[np.ndarray], columns: dict[int, int], folds: int = 4) -> Chain:
    """Train one model per target in order; x: rows by features, 0 or 1."""
    part, weights = np.arange(len(x)) % folds, []
    for y in targets:
        weights.append(_train(x, y))
        unseen = np.zeros(len(x), np.float32)
        for k in range(folds):
            if (part == k).any() and (part != k).any():
                unseen[part == k] = _predict(x[part == k], _train(x[part != k], y[part != k]))
        x = np.hstack([x, unseen[:, None]])
    return Chain(columns, weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, features: int = 1000) -> Chain:
    """Fit on at most about `sample_rows` labelled documents, half of them
    toxic where there are enough. Rows with a null label are left out. Without
    toxic or without clean labels the chain finds nothing toxic."""
    wanted = labels.select(labels["doc_id"].alias("label_id"), labels["toxic"].cast("int").alias("y")).where("y in (0, 1) and label_id is not null")
    counts = {r["y"]: r["count"] for r in wanted.groupBy("y").count().collect()}
    if len(counts) < 2:
        return Chain({}, [np.array([-30.0], np.float32), np.array([0, -30.0], np.float32)])
    share = F.when(F.col("y") == 1, sample_rows / 2 / counts[1]).otherwise(sample_rows / 2 / counts[0])
    wanted = wanted.where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 20)) / (1 << 20) < share)
    rows = docs.select(docs["doc_id"], whole_text(docs).alias("text")).join(F.broadcast(wanted), F.col("doc_id") == F.col("label_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.fromiter(text_features(t), np.int32).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["y", "f"])

    sample = rows.select("text", F.col("y").cast("long").alias("y")).mapInArrow(extract, "y long, f binary").toArrow()
    y = sample["y"].to_numpy().astype(np.float32)
    has = np.zeros((2, FEATURES), np.float32)
    for label, f in zip(y.astype(int), sample["f"]):
        has[label, np.frombuffer(f.as_buffer(), np.int32)] += 1
    clean, toxic = has
    lift = np.log((toxic + 0.5) / (y.sum() + 1)) - np.log((clean + 0.5) / (len(y) - y.sum() + 1))
    best = np.argsort(-np.where(toxic >= 4, toxic * lift, -1), kind="stable")[:features]
    best = best[(toxic[best] >= 4) & (lift[best] > 1.5)]
    place = np.full(FEATURES, -1)
    place[best] = np.arange(len(best))
    x = np.zeros((len(y), len(best)), np.float32)
    for k, f in enumerate(sample["f"]):
        at = place[np.frombuffer(f.as_buffer(), np.int32)]
        x[k, at[at >= 0]] = 1
    terms = x.sum(axis=1)
    intense = y * (terms > np.median(terms[y == 1]))
    return train_chain(x, [intense.astype(np.float32), y], {int(b): k for k, b in enumerate(best)})


def _indicators(texts: pd.Series, columns: dict[int, int], known: dict[str, tuple[int, ...]]) -> np.ndarray:
    """Which of the model's features each text has; `known` remembers words."""
    x = np.zeros((len(texts), len(columns)), np.float32)
    for i, text in enumerate(texts):
        for word in set(text.lower().split()):
            if (at := known.get(word)) is None:
                if len(known) > 300_000:
                    known.clear()
                at = known[word] = tuple(columns[f] for f in word_features(word) if f in columns)
            if at:
                x[i, list(at)] = 1
    return x


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """doc_id, `intense` and `toxic` (probabilities) and `rejected` (toxic >=
    threshold) of every document. Null and empty texts are clean."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            p = chain.predict(_indicators(batch["text"], chain.columns, known)).astype(float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "intense": p[:, 0], "toxic": p[:, 1], "rejected": p[:, 1] >= threshold})

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text")).mapInPandas(scored, "doc_id long, intense double, toxic double, rejected boolean")


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """The documents that the chain doesn't reject, all columns as they were."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            yield pd.Series(chain.predict(_indicators(texts, chain.columns, known))[:, 1] < threshold)

    return packed(docs, text=whole_text(docs)).where(clean("text")).select("row.*")
