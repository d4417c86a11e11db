"""Quality scores from a regularised quadratic discriminant.

Every text is measured once and its statistics are stored; only those small
rows meet the labels. Each class of labelled documents is described by the mean
and covariance of its transformed statistics, over all labelled rows. The
covariances are shrunk towards a shared diagonal, factored once (Cholesky), and
a document's score is the logistic function of the difference of the two
log-densities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.rows import fold, one_by_one, whole_text
from domusflow.session import cut_lineage

STATISTICS = ("words", "word_length", "distinct", "stutter", "shouted", "bangs", "marks", "bare_marks", "digits", "stops", "line_words", "repeated_lines", "common_word")
_MARKS = str.maketrans("", "", "#$%&*@^~=+<>_\\/{}[]")
_DIGITS = str.maketrans("", "", "0123456789")


def statistics(text: str) -> list[float]:
    """Transformed statistics of one whole text; an empty text gives the
    values of a text with one word of no letters."""
    words = text.split()
    n = max(1, len(words))
    chars = max(1, len(text))
    different = Counter(words)
    lines = [x for x in text.split("\n") if x]
    share = lambda part, whole: np.log(part / whole + 0.003)
    return [
        np.log1p(len(words)),
        np.log(sum(map(len, words)) / n + 1),
        np.log(len(different) + 1) / np.log(n + 2),
        share(sum(map(eq, words, words[1:])), n),
        share(sum(map(str.isupper, words)), n),
        share(text.count("!") + text.count("?"), n),
        share(chars - len(text.translate(_MARKS)), chars),
        share(words.count("|") + words.count("-") + words.count("*"), n),
        share(chars - len(text.translate(_DIGITS)), chars),
        share(text.count(".") + text.count(","), n),
        np.log(n / max(1, len(lines)) + 1),
        share(len(lines) - len(set(lines)), max(1, len(lines))),
        share(max(different.values(), default=0), n),
    ]


@dataclass
class Discriminant:
    """Two Gaussian classes: log priors, means and Cholesky factors."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(prior - 0.5 * (z * z).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text; null texts are empty ones."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [np.array(statistics(t), np.float64) for t in one_by_one(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text(docs).alias("text"))
    return cut_lineage(texts.mapInArrow(measured, "doc_id long, statistics array<double>"), "text-statistics")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, len(STATISTICS))


def fit(measured: DataFrame, labels: DataFrame, label: str = "quality", shrinkage: float = 0.05) -> Discriminant:
    """Fit on every labelled document of measure(). Rows whose label is neither
    0 nor 1 are left out; a repeated label of a document counts as often as it
    stands. With labels of one class only, that class gets all the weight."""
    d = len(STATISTICS)
    wanted = labels.select(labels["doc_id"].alias("label_id"), labels[label].cast("int").alias("y")).where("y in (0, 1)")
    rows = measured.join(wanted, F.col("doc_id") == F.col("label_id")).select("statistics", "y")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x, y = _matrix(batch.column(0)), np.asarray(batch.column(1))
            for k in (0, 1):
                own = x[y == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_pydict({"y": [0, 1], "m": list(total)})

    parts = rows.mapInArrow(moments, "y long, m array<double>")
    sums = parts.select("y", F.posexplode("m")).groupBy("y", "pos").agg(F.sum("col").alias("s")).collect()
    total = np.zeros((2, 1 + d + d * d))
    for r in sums:
        total[r["y"], r["pos"]] = r["s"]
    n = np.maximum(total[:, 0], 1)
    means = total[:, 1 : 1 + d] / n[:, None]
    spread = total[:, 1 + d :].reshape(2, d, d) / n[:, None, None] - np.einsum("ki,kj->kij", means, means)
    shared = np.diag((spread * n[:, None, None]).sum(axis=0) / n.sum()) + 1e-3
    covariances = [(1 - shrinkage) * s + shrinkage * np.diag(shared) + 1e-4 * np.eye(d) for s in spread]
    return Discriminant(np.log((total[:, 0] + 1) / (total[:, 0].sum() + 2)), means, np.linalg.cholesky(np.array(covariances)))


def score_quality(measured: DataFrame, model: Discriminant, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= threshold) of every
    document of measure()."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = model.score(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(s), pa.array((s >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return measured.select("doc_id", "statistics").mapInArrow(scored, "doc_id long, score double, predicted int")


def held_out_quality(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of fold 0."""
    measured = measure(docs)
    scores = score_quality(measured, fit(measured, labels.where(fold(labels["doc_id"], folds) != 0)))
    return scores.select("doc_id", (fold(scores["doc_id"], folds) == 0).alias("held_out"), "score", "predicted")
