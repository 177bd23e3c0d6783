"""Text quality from graded ratings, by ordinal regression.

Ratings are ordered grades, not classes: all grades share one set of weights on
hashed text features, and ordered thresholds cut the resulting score into
grades (a cumulative-link model).  For any text the model gives the expected
grade and the probability of reaching a given one, by which texts are chosen.
"""

from __future__ import annotations

import math
import operator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 20
PREFIX_BYTES = (4, 5, 6)

_LETTERS = bytes(b for b in range(256) if chr(b).isalpha() and b < 128) + bytes(range(128, 256))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SPACE = b" \t\n\r\x0b\x0c"
_NO_CAPITALS = bytes(set(range(256)) - set(_CAPITALS))
_NO_SYMBOLS = _LETTERS + _SPACE + b"0123456789.,'"
_WORD_BREAKS = bytes(b if b in _LETTERS or b in b"0123456789" else 32 for b in range(256))


def text_features(text: str | None) -> set[int]:
    """Hashed features of a text: its distinct words and their beginnings, and how much of it is capitals, symbols and repetition.

    The beginnings stand for a word in all its endings.  A share has one feature for each twentieth it exceeds, so that rare high shares also count as the common lower ones.
    """
    raw = (text or "").encode()
    words = raw.lower().translate(_WORD_BREAKS).split()
    distinct = set(words)
    found = set(map(crc32, distinct))
    for size in PREFIX_BYTES:
        found.update(map(crc32, {b"%s-" % word[:size] for word in distinct if len(word) > size}))
    shares = {
        b"capitals": len(raw.translate(None, _NO_CAPITALS)) / max(1, len(raw)),
        b"symbols": len(raw.translate(None, _NO_SYMBOLS)) / max(1, len(raw)),
        b"repeats": sum(map(operator.eq, words, words[1:])) / max(1, len(words)),
    }
    found.update(crc32(b"share of %s: over %d" % (name, k)) for name, share in shares.items() for k in range(math.ceil(20 * share)))
    return {h % FEATURES for h in found}


class OrdinalModel:
    """Weights on features and rising thresholds; grade k or more has probability sigmoid(score - threshold[k - 1])."""

    def __init__(self, weights: dict[int, float], thresholds: list[float]):
        self.weights, self.thresholds = weights, np.array(thresholds)

    def reaching(self, texts: pd.Series) -> np.ndarray:
        """For each text, the probabilities of reaching grade 1, 2 and so on."""
        weight = self.weights.get
        scores = np.array([sum(filter(None, map(weight, text_features(t)))) for t in texts], float)
        return 1 / (1 + np.exp(self.thresholds - scores[:, None]))


def fit_ordinal(samples: list[np.ndarray], grades: np.ndarray, penalty: float = 0.5, steps: int = 300, clear: float = 5.0) -> OrdinalModel:
    """Fit weights and thresholds by full-batch gradient steps with an L1 penalty.

    A feature takes part if the mean grade of its samples lies ``clear``
    standard errors or more from the overall mean, so a long text doesn't gather
    small weights from its many ordinary words.
    """
    top = int(grades.max())
    # Sample by sample, so that memory holds little besides the samples themselves.
    seen, shift = np.zeros(FEATURES), np.zeros(FEATURES)
    for sample, above_mean in zip(samples, grades - grades.mean()):
        seen[sample] += 1
        shift[sample] += above_mean
    telling = (seen > 0) & (np.abs(shift) >= clear * grades.std() * np.sqrt(seen))
    names, place = np.flatnonzero(telling), np.cumsum(telling) - 1
    kept = [place[sample[telling[sample]]] for sample in samples]
    row, column = np.repeat(np.arange(len(kept)), [len(k) for k in kept]), np.concatenate(kept)
    weights, cuts = np.zeros(len(names)), np.linspace(-2, -1, top)
    seen_w, seen_c = np.full(len(names), 1e-8), np.full(top, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, weights[column], len(samples))
        above = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
        # P(grade = k) is the difference of two neighbouring tails.
        tails = np.hstack([np.ones((len(score), 1)), above, np.zeros((len(score), 1))])
        slopes = tails * (1 - tails)
        at = np.arange(len(score))
        chance = np.maximum(tails[at, grades] - tails[at, grades + 1], 1e-9)
        pull = -(slopes[at, grades] - slopes[at, grades + 1]) / chance
        for_cut = np.zeros(top + 2)
        np.add.at(for_cut, grades, slopes[at, grades] / chance)
        np.add.at(for_cut, grades + 1, -slopes[at, grades + 1] / chance)
        gradient = np.bincount(column, pull[row], len(names))
        seen_w += gradient**2
        seen_c += for_cut[1:-1] ** 2
        rate = 0.5 / np.sqrt(seen_w)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        cuts = np.sort(cuts - 0.5 / np.sqrt(seen_c) * for_cut[1:-1])
    return OrdinalModel({int(n): float(w) for n, w in zip(names, weights) if w}, cuts.tolist())


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, sample_rows: int = 8_000, id_col: str = "doc_id", text_col: str = "text"
) -> OrdinalModel:
    """Fit the model on ``sample_rows`` rated documents at most, chosen by a hash of their identifier.

    Each identifier counts once, with its lowest grade, and of several texts under
    it the one whose features come first, so that the same rows give the same model
    however they are stored.  ``ratings`` holds ``(doc_id, grade)`` with grades 0, 1, 2 and so on; rows
    with a null in either are left out.  Without two different grades there is
    nothing to learn, and the model lets every text pass.
    """
    chosen = ratings.select("doc_id", F.col("grade").cast("int")).where("doc_id is not null and grade is not null")
    chosen = chosen.groupBy("doc_id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # Packed as 32-bit integers, which take a tenth of the memory of a list on the driver.
    features = F.pandas_udf(lambda texts: texts.map(lambda t: np.array(sorted(text_features(t)), "<i4").tobytes()), "binary")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # The sample has sample_rows rows at most, so it can be broadcast and its features collected.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "grade", features("text").alias("features"))
    rows = sorted(rows.groupBy("doc_id", "grade").agg(F.min("features").alias("features")).collect())
    grades = np.array([r["grade"] for r in rows], np.int64)
    if len(set(grades.tolist())) < 2:
        return OrdinalModel({}, [-30.0])
    return fit_ordinal([np.frombuffer(r["features"], "<i4") for r in rows], grades)


def quality(text: Column, model: OrdinalModel) -> Column:
    """``struct(expected_grade, tail_probability)`` of a text column; the tail is that of the highest grade.

    A null text is rated like an empty one.
    """
    shared = _broadcast(model)

    def rate(texts: pd.Series) -> pd.DataFrame:
        reaching = shared.value.reaching(texts)
        return pd.DataFrame({"expected_grade": reaching.sum(axis=1), "tail_probability": reaching[:, -1]})

    return F.pandas_udf(rate, "expected_grade double, tail_probability double")(text)


def _broadcast(model: OrdinalModel):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)


def rated_documents(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """``(doc_id, expected_grade, tail_probability, selected)`` for every row."""
    rated = docs.select(F.col(id_col).alias("doc_id"), quality(F.col(text_col), model).alias("q"))
    return rated.select("doc_id", "q.*", (F.col("q.tail_probability") >= least).alias("selected"))


def selected_documents(docs: DataFrame, model: OrdinalModel, text_col: str = "text", least: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose probability of the highest grade is under ``least``."""
    return docs.where(quality(F.col(text_col), model)["tail_probability"] >= least)
