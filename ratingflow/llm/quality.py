"""Text quality by a regularised quadratic discriminant.

Every whole text is reduced to a few statistics, transformed so that they are
roughly normal.  For either class the mean and the covariance of the
statistics are estimated from labelled texts; the covariance is shrunk towards
a diagonal one.  A text's score is the probability of the good class: the
difference of the two log densities, each a Mahalanobis distance that the
cached Cholesky factor of the class turns into a plain sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import map_batches, schema_with, slices
from ratingflow.llm.words import word_hashes

STATISTICS = ("log_words", "word_length", "word_length_spread", "capitals", "marks", "digits", "lines", "new_words",
              "most_frequent_word", "repeated_neighbours", "words_with_capital", "words_with_mark")

_bytes = np.arange(256)
_UPPER = (_bytes >= 65) & (_bytes <= 90)
_DIGIT = (_bytes >= 48) & (_bytes <= 57)
_MARK = (_bytes > 32) & (_bytes < 127) & ~_DIGIT & ~_UPPER & ~((_bytes >= 97) & (_bytes <= 122))
_SPACE = np.isin(_bytes, [32, *range(9, 14)])
_LETTER_START = _bytes < 0x80  # or the first byte of a longer character
_LETTER_START |= _bytes >= 0xC0


def _share(part: np.ndarray | int, whole: np.ndarray | int, usual: float, weight: float = 20) -> np.ndarray:
    """Log of a share; short texts are drawn towards the usual share."""
    return np.log((part + usual * weight) / (whole + weight) + 1e-3)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for every text; a null text counts as empty."""
    words, first = word_hashes(texts)
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out = np.empty((len(texts), len(STATISTICS)))
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        w, text = words[first[i]:first[i + 1]], data[start:end]
        n = len(w)
        often = np.bincount(text, minlength=256)
        letters = int(often[_LETTER_START & ~_SPACE].sum())
        _, copies = np.unique(w, return_counts=True)
        inside = ~_SPACE[text]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        lengths = np.add.reduceat(inside & _LETTER_START[text], starts, dtype=np.int64) if n else np.zeros(0)
        expected = n ** 0.87  # distinct words grow more slowly than words
        out[i] = (
            np.log1p(n), (letters + 5 * 20) / (n + 20), np.log((np.square(lengths - 5.0).sum() + 8 * 20) / (n + 20)),
            _share(often[_UPPER].sum(), letters, 0.015, 100), _share(often[_MARK].sum(), letters, 0.025, 100),
            _share(often[_DIGIT].sum(), letters, 0.001, 100), _share(often[10], n, 0.025),
            np.log((len(copies) + 20) / (expected + 20)), _share(copies.max(initial=0), n, 0.06),
            _share((w[1:] == w[:-1]).sum(), n, 0.005),
            _share(np.maximum.reduceat(_UPPER[text], starts).sum() if n else 0, n, 0.1),
            _share(np.maximum.reduceat(_MARK[text], starts).sum() if n else 0, n, 0.12))
    return out


def with_statistics(df: DataFrame, text: str = "text", statistics: str = "statistics") -> DataFrame:
    """``df`` without its text but with the statistics of the whole text."""
    kept = [c for c in df.columns if c not in (text, statistics)]

    def run(batches):
        for part in slices(batches, "_text"):
            values = text_statistics(part.column(part.num_columns - 1))
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], [*kept, statistics])

    return map_batches(df.select(*kept, df[text].alias("_text")), run,
                       schema_with(df.select(*kept), f"`{statistics}` array<double>"))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0 and 1) the log prior, the mean and the inverse Cholesky factor."""
    log_prior: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of statistics."""
        log_density = [prior + np.log(np.diagonal(factor)).sum() - np.square((x - mean) @ factor.T).sum(axis=1) / 2
                       for prior, mean, factor in zip(self.log_prior, self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, label: str = "label", statistics: str = "statistics",
                     shrinkage: float = 0.1) -> Discriminant:
    """Fit on all rows whose label is 0 or 1; other and null labels are left out.

    Sums and products are aggregated by Spark, so the driver gets two rows
    whatever the number of texts.  Covariances are mixed with ``shrinkage``
    parts of their own diagonal.  A class with few rows leans on the
    covariance of both; without any rows both classes are alike.
    """
    k = len(STATISTICS)
    x = F.col(statistics)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    rows = labelled.filter(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x[i]) for i in range(k)]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    n, sums, products = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for row in rows:
        n[row.label], sums[row.label] = row.n, row.sums
        for (i, j), value in zip(pairs, row.products):
            products[row.label, i, j] = products[row.label, j, i] = value
    total = max(n.sum(), 1)
    overall = sums.sum(axis=0) / total
    means = (sums + overall) / (n[:, None] + 1)
    own = products - means[:, :, None] * sums[:, None, :] - sums[:, :, None] * means[:, None, :] \
        + n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = own.sum(axis=0) / total + np.eye(k) * 1e-3
    factors = []
    for c in range(2):
        covariance = (own[c] + k * pooled) / (n[c] + k)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diagonal(covariance))
        factors.append(np.linalg.inv(np.linalg.cholesky(covariance)))
    return Discriminant(np.log((n + 1) / (n.sum() + 2)), means, np.array(factors))


def score_statistics(df: DataFrame, model: Discriminant, statistics: str = "statistics",
                     score: str = "score") -> DataFrame:
    """``df`` with the statistics replaced by the score, 0 to 1."""
    kept = [c for c in df.columns if c not in (statistics, score)]

    def run(batches):
        for batch in batches:
            x = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.scores(x))], [*kept, score])

    return map_batches(df.select(*kept, df[statistics].alias("_x")), run, schema_with(df.select(*kept), f"`{score}` double"))


def score_texts(df: DataFrame, model: Discriminant, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the score of every whole text."""
    kept = [c for c in df.columns if c != score]

    def run(batches):
        for part in slices(batches, text):
            scores = model.scores(text_statistics(part.column(kept.index(text))))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*kept, score])

    return map_batches(df.select(*kept), run, schema_with(df.select(*kept), f"`{score}` double"))
