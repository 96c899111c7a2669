"""Text quality learned from preferences (Bradley-Terry).

Every document has a strength, a weighted sum of its features, and of two documents
the one is preferred with a chance of sigmoid(difference of strengths). The weights are
fitted by logistic regression on the feature differences of pairs, a good document and
a poor one each. A quantile of the strengths, at the share of poor documents, is the
threshold; a document's score is the chance that it is preferred to one at the threshold.

Features describe how a text is written, not what about: the shapes of its words
(letters, capitals, digits and signs in the order they come), how often words and lines
repeat, and how long they are. They work alike in all languages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.ordered import with_number
from stockyard.session import shared_root

SHAPES = 128
STYLES = 8
PAIRS_EACH = 2
# Small letters and bytes beyond ASCII become "a", capitals "A", digits "0"; signs stay.
SHAPE_OF = bytes(
    97 if c >= 128 or chr(c).islower() else 65 if chr(c).isupper() else 48 if chr(c).isdigit() else c for c in range(256)
)
SEVERAL = re.compile(rb"a{2,}|A{2,}|0{2,}")


def features(text: str | None) -> np.ndarray:
    """The features of one text; all are 0 for a text without words."""
    found = np.zeros(SHAPES + STYLES, np.float32)
    raw = text.encode() if text else b""
    words = raw.split()
    n = len(words)
    if not n:
        return found
    for shape, count in Counter(raw.translate(SHAPE_OF).split()).items():
        found[crc32(SEVERAL.sub(lambda several: several[0][:1], shape)) % SHAPES] += count / n
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    found[SHAPES:] = [
        1.0,
        np.log1p(n) / 10,
        len(counts) / n,
        counts.most_common(1)[0][1] / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        min(1.0, len(raw) / n / 20),
        len(set(lines)) / len(lines),
        min(1.0, n / len(lines) / 100),
    ]
    return found


def feature_column(text: str = "text") -> Column:
    @F.pandas_udf("array<float>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t) for t in texts], dtype=object)

    return described(F.col(text))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    threshold: float

    def score(self, text: str | None) -> float:
        """The chance that a text is preferred to one at the threshold."""
        return float(1 / (1 + np.exp(np.clip(self.threshold - features(text) @ self.weights, -700, 700))))


def preference_pairs(described: DataFrame, pairs_each: int = PAIRS_EACH) -> DataFrame:
    """``difference`` and ``label`` of pairs of a good and a poor document (``quality`` 1 and 0).

    The rows of each kind are numbered and pair t takes number t of both, starting over
    where a kind ends, so every row takes part in ``pairs_each`` pairs or more. Half of
    the pairs name the good document first.
    """
    numbered = with_number(described, "key", "n", group_by=["quality"]).select("quality", "n", "features")
    sizes = {r.quality: r["count"] for r in described.groupBy("quality").count().collect()}
    good, poor = sizes.get(1, 0), sizes.get(0, 0)
    if not good or not poor:
        return described.sparkSession.createDataFrame([], "difference array<float>, label int")
    t = F.col("id")
    turn = F.floor(t / max(good, poor))
    pairs = described.sparkSession.range(max(good, poor) * pairs_each).select(
        ((t + turn) % good).alias("good"), (t % poor).alias("poor"), (t % 2).cast("int").alias("label")
    )
    better = numbered.where("quality = 1").select(F.col("n").alias("good"), F.col("features").alias("better"))
    worse = numbered.where("quality = 0").select(F.col("n").alias("poor"), F.col("features").alias("worse"))
    difference = F.zip_with("better", "worse", lambda b, w: F.when(F.col("label") == 1, b - w).otherwise(w - b))
    return pairs.join(better, "good").join(worse, "poor").select(difference.alias("difference"), "label")


def strength(weights: np.ndarray) -> Column:
    """The weighted sum of column ``features``."""
    weighted = F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda f, w: f * w)
    return F.aggregate(weighted, F.lit(0.0), lambda a, x: a + x)


def described(texts: DataFrame) -> DataFrame:
    """``texts`` with ``features`` and ``key``, a hash of the text, in place of ``text``; written once for several uses."""
    shared_root(texts.sparkSession)
    kept = [c for c in texts.columns if c not in ("text", "features", "key")]
    return texts.select(*kept, F.xxhash64("text").alias("key"), feature_column().alias("features")).checkpoint()


def fit(rows: DataFrame) -> QualityModel:
    """Fit a model on every row of ``described`` texts with ``quality`` 1 (good) or 0 (poor).

    Unless there are rows of both kinds every score is one half.
    """
    shared_root(rows.sparkSession)
    rows = rows.where(F.col("quality").isin(0, 1)).select(F.col("quality").cast("int").alias("quality"), "key", "features")
    rows = rows.checkpoint()
    good, poor = rows.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    if not good or not poor:
        return QualityModel(np.zeros(SHAPES + STYLES), 0.0)
    pairs = preference_pairs(rows).select(array_to_vector("difference").alias("features"), "label")
    ranker = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50)
    weights = ranker.fit(pairs).coefficients.toArray()
    # Half-way between the last row that the share of poor documents reaches and the next one.
    places = with_number(rows.select(strength(weights).alias("strength")), "strength", "place")
    threshold = places.where(F.col("place").isin(poor - 1, poor)).agg(F.avg("strength")).first()[0]
    return QualityModel(weights, float(threshold))


def train(labelled: DataFrame) -> QualityModel:
    """Fit a model on every row's ``text`` and ``quality`` (1 good, 0 poor); other values of ``quality`` are ignored."""
    return fit(described(labelled.where(F.col("quality").isin(0, 1)).select("text", "quality")))


def described_quality(model: QualityModel) -> Column:
    """The score of ``described`` texts, 0 to 1, equal to that of ``quality`` up to rounding."""
    return 1 / (1 + F.exp(F.lit(model.threshold) - strength(model.weights)))


def quality(model: QualityModel, text: str = "text") -> Column:
    """The score of column ``text``, 0 to 1. NULL, empty and blank texts count as texts without words."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return scored(F.col(text))
