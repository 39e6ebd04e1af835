"""A quality score from a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics.  Per class, one
aggregation sums the vectors and their products, which gives the mean and the
covariance; the covariance is shrunk towards the pooled one and its diagonal.
The score compares the two log densities: Mahalanobis distances from Cholesky
factors that are worked out once and travel with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.llm.hashing import slices, window_hashes, word_hashes
from hitmeter.llm.tables import saved

FEATURES = (
    "words", "word_bytes", "symbols", "shouts", "capitals", "digits", "stops", "lines",
    "repeated_lines", "repeated_windows", "distinct_words",
)
#: Share of each class covariance that is replaced by the pooled one, and then by the diagonal.
POOLED = 0.2
DIAGONAL = 0.1
#: Log density differences are divided by this before they become probabilities.
SOFTNESS = 4.0

_GROUPS = {"symbols": b"#*$%&|<>", "shouts": b"!", "capitals": bytes(range(65, 91)), "digits": b"0123456789", "stops": b".", "lines": b"\n"}


def _repeated(values: np.ndarray) -> float:
    return 1 - len(np.unique(values)) / len(values) if len(values) else 0.0


def text_vectors(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and blank texts give the same finite row."""
    words, at = word_hashes(texts)
    rows = np.zeros((len(texts), len(FEATURES)))
    for row, text, a, b in zip(rows, texts, at[:-1], at[1:]):
        data = (text or "").encode("utf-8", "surrogatepass")
        counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        n = b - a
        shares = [np.log1p(100 * counts[list(chars)].sum() / (n + 1)) for chars in _GROUPS.values()]
        lines = [line for line in data.split(b"\n") if line.strip()]
        row[:] = (
            np.log1p(n), np.log1p(len(data) / (n + 1)), *shares,
            1 - len(set(lines)) / len(lines) if lines else 0.0,
            _repeated(window_hashes(words[a:b], 3)), np.log1p(len(np.unique(words[a:b]))) - np.log1p(n),
        )
    return rows


class Discriminant(NamedTuple):
    """Means, inverse Cholesky factors, log determinants and log priors of classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    log_dets: np.ndarray
    log_priors: np.ndarray

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher where class 1 is likelier."""
        logs = [
            p - d - 0.5 * (((vectors - m) @ w.T) ** 2).sum(axis=1)
            for m, w, d, p in zip(self.means, self.whiten, self.log_dets, self.log_priors)
        ]
        return 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / SOFTNESS, -60, 60)))


def vectors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``vector`` for every row of ``docs`` (``doc_id`` and ``text``), null and empty texts included.

    Labels are joined to these short rows, so that no text is shuffled.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].str.len().fillna(0).astype(int).tolist()):
                rows = batch.iloc[part]
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "vector": list(text_vectors(rows["text"].tolist()))})

    described = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(describe, "doc_id long, vector array<double>")
    return saved(described, "text-vectors")


def fit(labelled: DataFrame) -> Discriminant:
    """Learn from all rows of ``labelled`` (``vector`` and ``quality``, 0 or 1; null labels are left out).

    Only sums over the rows reach the driver, one small row per task and class.
    A class without rows takes the pooled mean and covariance.
    """
    k = len(FEATURES)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + k + k * k))
        for batch in batches:
            x = np.array(batch["vector"].tolist()).reshape(-1, k)
            for c in (0, 1):
                own = x[batch["quality"].to_numpy() == c]
                total[c] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        yield pd.DataFrame({"quality": [0, 1], "sums": list(total)})

    parts = labelled.where("quality in (0, 1)").select("vector", F.col("quality").cast("int").alias("quality")).mapInPandas(sums, "quality int, sums array<double>")
    columns = [F.sum(F.get("sums", F.lit(i))).alias(str(i)) for i in range(1 + k + k * k)]
    found = {r[0]: np.array(r[1:]) for r in parts.groupBy("quality").agg(*columns).collect()}
    moments = np.array([found.get(c, np.zeros(1 + k + k * k)) for c in (0, 1)])

    def spread(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = m[1 : k + 1] / max(m[0], 1)
        return mean, m[k + 1 :].reshape(k, k) / max(m[0], 1) - np.outer(mean, mean)

    pooled_mean, pooled = spread(moments.sum(axis=0))
    means, whiten, log_dets = [], [], []
    for m in moments:
        mean, own = spread(m) if m[0] else (pooled_mean, pooled)
        own = (1 - POOLED) * own + POOLED * pooled
        own = (1 - DIAGONAL) * own + DIAGONAL * np.diag(np.diag(own)) + 1e-4 * np.eye(k)
        factor = np.linalg.cholesky(own)
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        log_dets.append(np.log(np.diag(factor)).sum())
    priors = np.log((moments[:, 0] + 1) / (moments[:, 0].sum() + 2))
    return Discriminant(np.array(means), np.array(whiten), np.array(log_dets), priors)


def scored(described: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``vectors``; only the text decides the score."""

    @F.pandas_udf("double")
    def score(vector: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(vector.tolist()).reshape(-1, len(FEATURES))))

    return described.select("doc_id", score("vector").alias("score"))
