"""A quality classifier: kernel ridge regression on document statistics.

Each text is reduced to a few statistics of its characters, words and lines.
*Random Fourier features* (cosines of random projections) of the standardised
statistics approximate a Gaussian kernel, so a linear fit on them bends like a
kernel method but costs one pass: every partition adds up its part of the normal
equations, and only these sums, whose size does not depend on the rows, are solved
on the driver.  *Isotonic* calibration on rows the fit did not see turns the ridge
scores into probabilities that never fall as the score rises.

Training takes at most ``max_rows`` labelled rows, drawn by hash.  Scoring covers
every document in whole texts.  Without labels of both kinds every score is the
share of good labels (0.5 without any).  Null and empty texts have statistics of
zero and are scored like others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import bound_batches
from churnwise.sources.staging import stage

FEATURES = 256       # random Fourier features
WIDTH = 3.0          # of the Gaussian kernel, in standard deviations
RIDGE = 1e-3         # penalty per training row
TRAINING_ROWS = 100_000
BINS = 200           # score bins of the calibration

_BYTE = np.arange(256)
_CLASSES = np.stack([
    (_BYTE >= 0x61) & (_BYTE <= 0x7A),                                   # lower-case letters
    (_BYTE >= 0x41) & (_BYTE <= 0x5A),                                   # capitals
    (_BYTE >= 0x30) & (_BYTE <= 0x39),                                   # digits
    _BYTE >= 0x80,                                                       # beyond ASCII
    np.isin(_BYTE, [ord(c) for c in ".,;:?'\"-()"]),                     # punctuation
    _BYTE == ord("!"),
    np.isin(_BYTE, [ord(c) for c in "#*$%&|<>{}[]=_~^\\/@+"]),           # markup, symbols
    _BYTE == 0x0A,
]).astype(float)
STATISTICS = _CLASSES.shape[0] + 6


def text_statistics(text: str | None) -> np.ndarray:
    """Character class shares, sizes and repetition of one whole text."""
    out = np.zeros(STATISTICS)
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return out
    words, lines = raw.split(), raw.split(b"\n")
    k = len(_CLASSES)
    out[:k] = np.sqrt(_CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
                      / len(raw))
    out[k] = np.log1p(len(words))
    out[k + 1] = len(raw) / (1 + len(words))
    out[k + 2] = len(set(words)) / max(1, len(words)) ** 0.9             # vocabulary
    out[k + 3] = np.log1p(len(words) / len(lines))                       # words per line
    out[k + 4] = 1 - len(set(lines)) / len(lines)                        # repeated lines
    out[k + 5] = sum(len(w) == 1 for w in words) / (1 + len(words))      # lone characters
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray       # ridge scores
    levels: np.ndarray      # calibrated probabilities at the knots

    def score(self, x: np.ndarray) -> np.ndarray:
        ridge = fourier((x - self.mean) / self.scale) @ self.weights
        return np.clip(np.interp(ridge, self.knots, self.levels), 0.0, 1.0)


def fourier(z: np.ndarray) -> np.ndarray:
    """Random Fourier features (and a constant) of standardised rows."""
    rng = np.random.default_rng(20)
    directions = rng.normal(size=(z.shape[1], FEATURES)) / WIDTH
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos(np.clip(z, -8, 8) @ directions + shift)
    return np.column_stack((waves, np.ones(len(z))))


def isotonic(score: np.ndarray, good: np.ndarray, weight: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins, in score order, until their shares never fall."""
    pools: list[list[float]] = []          # weighted score, weighted good, weight
    for s, g, w in zip(score, good, weight):
        pools.append([s * w, g, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def with_statistics(docs: DataFrame, text: str = "text", name: str = "stats") -> DataFrame:
    """``docs`` with a column of text statistics."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return docs.withColumn(name, measured(F.col(text)))


def train(rows: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on rows (doc_id, stats, label 0/1); a quarter of them calibrates."""
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).first()
    n, good = counts["n"], counts["good"] or 0
    if good in (0, n):
        level = good / n if n else 0.5
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1),
                            np.zeros(1), np.array([level]))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < F.lit(max_rows / n)) if n > max_rows else rows
    # The sample is bounded, and so are these sums: one row per partition.
    sample = stage(sample.select("stats", "label", (F.pmod(F.xxhash64(F.lit("fold"), "doc_id"),
                                                           F.lit(4)) == 0).alias("calibrates")),
                   "quality-sample").coalesce(16)

    def sums(name: str, compute) -> list[np.ndarray]:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for b in batches:
                if len(b):
                    part = compute(np.stack(b["stats"].to_numpy()), b["label"].to_numpy(float),
                                   b["calibrates"].to_numpy(bool))
                    total = part if total is None else total + part
            if total is not None:
                yield pd.DataFrame({name: [total.ravel()]})
        return [np.array(r[0]) for r in sample.mapInPandas(run, f"{name} array<double>").collect()]

    moments = sum(sums("moments", lambda x, y, c: np.stack(
        (np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0))))).reshape(3, -1)
    mean = moments[1] / moments[0]
    scale = np.sqrt(np.maximum(moments[2] / moments[0] - mean ** 2, 1e-9))

    def normal_equations(x, y, c):
        z = fourier((x[~c] - mean) / scale)
        return np.column_stack((z.T @ z, z.T @ y[~c]))

    equations = sum(sums("equations", normal_equations)).reshape(FEATURES + 1, FEATURES + 2)
    penalty = RIDGE * max(1.0, equations[-1, FEATURES]) * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])

    def histogram(x, y, c):
        ridge = fourier((x[c] - mean) / scale) @ weights
        k = np.clip(((ridge + 0.5) * BINS / 2).astype(int), 0, BINS - 1)
        return np.stack([np.bincount(k, w, minlength=BINS) for w in (ridge, y[c], np.ones(len(k)))])

    total = sum(sums("histogram", histogram)).reshape(3, BINS)
    used = total[2] > 0
    if not used.any():
        return QualityModel(mean, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    knots, levels = isotonic(total[0][used] / total[2][used], total[1][used], total[2][used])
    # Beyond and between the pools the score still rises a little, which keeps its order.
    knots = np.concatenate(([knots[0] - 1], knots, [knots[-1] + 1]))
    levels = np.concatenate(([levels[0] * 0.9], levels, [1 - (1 - levels[-1]) * 0.9]))
    return QualityModel(mean, scale, weights, knots, levels)


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that no fit may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                   text: str = "text", label: str = "quality",
                   max_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score (likelihood of a good label) and predicted per document.

    An id with both labels counts as 0.  Empty tables give no rows.
    """
    measured = stage(with_statistics(docs.select(F.col(doc_id).alias("doc_id"),
                                                 F.col(text).alias("text")))
                     .select("doc_id", "stats"), "statistics")
    known = (labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    model = train(measured.join(known, "doc_id"), max_rows)

    @F.pandas_udf("double")
    def scored(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats.to_numpy())) if len(stats) else [], dtype=float)

    return (measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                            scored("stats").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
