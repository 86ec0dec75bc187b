"""Quality classifier learned from trusted good texts and unlabelled ones.

Nobody labels bad web text in full, so the classifier learns from positives alone:
texts marked good, and unlabelled text in which good and bad are mixed.  It minimises
the non-negative unbiased risk of positive-unlabelled learning: with class prior
``p``, the unlabelled loss less ``p`` times the positives' loss estimates the loss on
bad texts, and where that estimate turns negative, training steps back from it.  The
prior is estimated too: among the texts that look best, good ones are as frequent in
the unlabelled sample, relative to the positives, as in all of it.

The model sees only the text: shares of characters, and how often words repeat.  It is
small and learned on the Spark driver from at most ``SAMPLE_ROWS`` texts of each kind;
scoring reads every whole text on the executors.  Null and empty texts get a score
like any other.  Without any positives, every text scores 0.5 and is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

#: Texts of each kind, positive and unlabelled, that the model is fitted on.
SAMPLE_ROWS = 8_000

#: Small and held back, so that single texts of a small sample can't be learned by heart.
HIDDEN = 8
STEPS = 700
SHRINKAGE = 0.03
BATCH = 512

_PUNCTUATION = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
_SIGNS = np.array([b for b in _PUNCTUATION if chr(b) not in ".,;:'\"()-"])


def text_features(text: bytes | None) -> list[float]:
    """Numbers that describe one UTF-8 text, most of them square roots of shares."""
    data = text or b""
    size = max(1, len(data))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n = max(1, len(words))
    repeats = sum(map(eq, words, words[1:]))
    classes = [counts[48:58].sum(), counts[65:91].sum(), counts[97:123].sum(), counts[128:].sum(), counts[10]]
    classes.append(counts[_SIGNS].sum())
    shares = np.sqrt(np.concatenate([counts[_PUNCTUATION], classes]) / size)
    return [*shares.tolist(), (repeats / n) ** 0.5, len(set(words)) / n, np.log1p(n) / 10, min(1.0, size / n / 50)]


@dataclass
class QualityModel:
    """One hidden layer over standardised features; ``score`` is the chance that a text is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def margin(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -30, 30)))


def _gradients(weights: list[np.ndarray], x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
    """Gradients of a loss whose derivative by the margin is ``slope``."""
    w1, b1, w2, _ = weights
    hidden = np.tanh(x @ w1 + b1)
    back = np.outer(slope, w2) * (1 - hidden**2)
    return [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum()]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss, by Adam on random batches."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    d = positive.shape[1]
    weights = [rng.normal(0, d**-0.5, (d, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    model = QualityModel(mean, scale, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        p = positive[rng.integers(0, len(positive), BATCH)]
        u = unlabelled[rng.integers(0, len(unlabelled), BATCH)]
        good_p, good_u = model.score(p), model.score(u)
        # Loss of calling a text good is 1 - score, of calling it bad is score.
        bad_risk = good_u.mean() - prior * good_p.mean()
        slope_p, slope_u = good_p * (1 - good_p) / BATCH, good_u * (1 - good_u) / BATCH
        if bad_risk >= 0:
            by_p, by_u = -2 * prior * slope_p, slope_u
        else:
            by_p, by_u = prior * slope_p, -slope_u
        x = (np.concatenate([p, u]) - mean) / scale
        grads = _gradients(weights, x, np.concatenate([by_p, by_u]))
        for k, g in enumerate(grads):
            g = g + SHRINKAGE * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            rate = 0.01 * min(1.0, 2 * (1 - step / (STEPS + 1)))
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
            )
        model.weights = weights
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled.

    One half of both samples trains a classifier of positives against unlabelled;
    on the other half, the share of unlabelled over that of positives above a score is
    smallest where no bad text is left.  A margin for chance keeps tiny top groups out.
    """
    half_p, half_u = len(positive) // 2, len(unlabelled) // 2
    ranker = fit(positive[:half_p], unlabelled[:half_u], 0.5, seed=1)
    good, mixed = np.sort(ranker.margin(positive[half_p:])), np.sort(ranker.margin(unlabelled[half_u:]))
    above_good = 1 - np.searchsorted(good, good) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    slack = len(good) ** -0.5 + len(mixed) ** -0.5
    best = np.argmin((above_mixed + slack) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def _features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents with these ids, at most ``SAMPLE_ROWS`` of them."""

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    sample = docs.join(F.broadcast(ids), "doc_id", "left_semi").select(
        described(F.col("text").cast("binary")).alias("features")
    )
    rows = sample.limit(SAMPLE_ROWS).collect()
    return np.array([r.features for r in rows]) if rows else np.empty((0, 0))


def train(docs: DataFrame, good: DataFrame) -> QualityModel | None:
    """Fit a model on ``docs (doc_id, text)``, of which those with an id in ``good`` are trusted."""
    docs = docs.select("doc_id", "text")

    def sample(ids: DataFrame) -> DataFrame:
        ids = ids.select("doc_id").where("doc_id is not null")
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)

    positive, unlabelled = _features(docs, sample(good)), _features(docs, sample(docs))
    if len(positive) < 2 or len(unlabelled) < 2:
        return None
    return fit(positive, unlabelled, estimate_prior(positive, unlabelled))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Score of a text, from 0 to 1."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.array([text_features(t.as_py()) for t in texts])))

    return scored(text.cast("binary"))


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that score at least 0.5, with all their columns."""
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on the documents that aren't held out; those labelled good are the positives."""
    learned = ~held_out(F.col("doc_id"))
    return train(docs.where(learned), labels.where((F.col("quality") == 1) & learned))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model trained on the ``labels`` table."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
