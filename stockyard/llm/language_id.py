"""Language identification with error-correcting output codes.

Every language has a codeword of signs. For each position of the code one binary
classifier over hashed character trigrams separates the languages with a plus
from those with a minus. A text gets one margin per position; the language whose
codeword loses least against the margins wins, each position weighted by how well
its classifier separates its two sides. Wrong bits are outvoted as long as the
codewords lie far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
ROWS_PER_LANGUAGE = 4000
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
# ASCII characters that are no letters become spaces.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased letters of a text, words set apart by spaces."""
    words = text.lower().encode().translate(LETTERS_ONLY).split()
    b = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - 15)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A sign matrix, one row per language: the best of many random codes by smallest row distance."""
    if languages < 2:
        return np.ones((languages, 1))
    length = max(7, 10 * int(np.ceil(np.log2(languages))))
    rng = np.random.default_rng(seed)
    best, best_distance = None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, length))
        code[0, np.abs(code.sum(axis=0)) == languages] *= -1
        apart = (length - code @ code.T) / 2
        distance = apart[~np.eye(languages, dtype=bool)].min()
        if distance > best_distance:
            best, best_distance = code, distance
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    trust: np.ndarray  # bits

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score between 0 and 1, and whether another language comes close."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        grams = trigrams(text)
        counts = np.bincount(grams, minlength=FEATURES) if len(grams) > FEATURES else None
        total = counts @ self.weights if counts is not None else self.weights[grams].sum(axis=0)
        margins = total / np.sqrt(max(len(grams), 1))
        losses = np.logaddexp(0, -self.code * margins) @ self.trust
        odds = np.exp(losses.min() - losses)
        score = float(1 / odds.sum())
        return self.languages[int(losses.argmin())], score, score < AMBIGUOUS_BELOW


def train(labelled: DataFrame, *, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit the binary classifiers on ``text`` and ``lang``.

    Rows with a NULL in either are ignored. About ``rows_per_language`` rows of each
    language are used, picked by a hash of the text; their trigrams are counted on
    the executors, so what reaches the driver is one number per language and feature.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((FEATURES, 1)), np.ones(1))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    picked = rows.where((F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000) < shares[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.text, batch.lang):
                totals.setdefault(lang, np.zeros(FEATURES, np.int64))
                totals[lang] += np.bincount(trigrams(text), minlength=FEATURES)
        for lang, n in totals.items():
            seen = np.nonzero(n)[0]
            yield pd.DataFrame({"lang": lang, "feature": seen, "n": n[seen]})

    counted = picked.mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = np.zeros((len(languages), FEATURES))
    for lang, part in counted.toPandas().groupby("lang"):
        table[languages.index(lang), part.feature] = part.n
    shares_of = (table + 0.1) / (table + 0.1).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    plus, minus = (code > 0).astype(float), (code < 0).astype(float)
    p = shares_of.T @ (plus / np.maximum(plus.sum(axis=0), 1))
    q = shares_of.T @ (minus / np.maximum(minus.sum(axis=0), 1))
    if len(languages) == 1:
        return LanguageModel(languages, code, np.zeros((FEATURES, 1)), np.ones(1))
    weights = np.log(p / q)
    apart = ((p - q) * weights).sum(axis=0)
    return LanguageModel(languages, code, weights, apart / apart.mean())


def language(model: LanguageModel, text: str = "text") -> Column:
    """A struct (lang, score, ambiguous) for column ``text``.

    NULL texts and texts without a letter are 'und' with score 0. The model's size
    depends on the number of languages only; it is sent with the function.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predicted(F.col(text))
