"""A text-quality classifier learnt from trusted positives and unlabelled text.

The model is logistic on a few shares of characters and words.  It minimises
the non-negative unbiased risk: the loss of calling positives negative is
estimated from the trusted positives, weighted by the class prior, and taken
off the loss of calling all unlabelled text negative; whenever that
difference falls below zero, which only overfitting can cause, the step goes
the other way.  The class prior comes from the same two samples: where a set of
texts holds a share ``u`` of the unlabelled and ``p`` of the positives, at most
``u / p`` of the unlabelled can be positive, and the highest scores give the
least such bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.storage import read

#: Labelled documents, and as many unlabelled ones, that the classifier is fitted on, at most.
MAX_FIT_ROWS = 20_000
#: Documents scoring less are rejected.
THRESHOLD = 0.3

#: Characters whose share of a text is a feature, by kind.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|\t", b"#$%&*@^~<>{}[]\\=+_`", b".,;:", b" \n\r")
_KIND_OF = np.stack([np.isin(np.arange(256), list(kind)) for kind in KINDS], axis=1).astype(float)
N_FEATURES = len(KINDS) + 3


def features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of each kind of character and of words that
    repeat the word before or the one before that, and the mean word length."""
    text = text or b""
    words = text.split()
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KIND_OF / max(1, len(text))
    again = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    second = sum(map(bytes.__eq__, words, words[2:])) / max(1, len(words))
    length = min(40.0, len(text) / max(1, len(words))) / 40
    return np.sqrt([*shares, again, second, length])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one constant) that minimise the non-negative risk."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.02
    p, u = (np.column_stack([(x - mean) / scale, np.ones(len(x))]) for x in (positive, unlabelled))
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        on_p, on_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        negative_risk = -np.log1p(-on_u + 1e-12).mean() + prior * np.log1p(-on_p + 1e-12).mean()
        negative = on_u @ u / len(u) - prior * on_p @ p / len(p)
        gradient = (prior * (on_p - 1) @ p / len(p) + negative if negative_risk >= 0 else -negative) + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    plain = w[:-1] / scale
    return np.append(plain, w[-1] - plain @ mean)


def estimated_prior(on_positive: np.ndarray, on_unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled texts, from the scores of both: the
    least ratio of the shares above a score, where each share may be off by
    its sampling error."""
    cuts = np.unique(on_positive)
    p, u = (1 - np.searchsorted(np.sort(x), cuts) / len(x) for x in (on_positive, on_unlabelled))
    error = np.sqrt(np.log(40) / 2 / len(on_positive)) + np.sqrt(np.log(40) / 2 / len(on_unlabelled))
    best = np.argmin((u + error) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def fit_with_prior(positive: np.ndarray, unlabelled: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Weights fitted in turns with the class prior that their scores give."""
    prior = 0.5
    for _ in range(rounds):
        weights = fit(positive, unlabelled, prior)
        prior = estimated_prior(*(x @ weights[:-1] for x in (positive, unlabelled)))
    return fit(positive, unlabelled, prior)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> np.ndarray | None:
    """Weights learnt from ``docs`` (``doc_id``, ``text``) and ``labels``
    (``doc_id``, ``quality``).  Documents marked 1 are the trusted positives;
    other marks are not used.  The unlabelled text is a sample of all ``docs``.

    At most ``max_rows`` documents of each kind, chosen by a hash of their id,
    are used.  Without any positive there is nothing to learn: None."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    def sample(ids: DataFrame) -> np.ndarray:
        chosen = ids.where("doc_id is not null").where(~held_out()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        # max_rows bounds the broadcast side; repeated ids are averaged to one row.
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", measured(F.col("text").cast("binary")).alias("f"))
        means = rows.groupBy("doc_id").agg(*(F.avg(F.col("f")[i]) for i in range(N_FEATURES))).orderBy("doc_id").toPandas()
        return means.iloc[:, 1:].to_numpy(float)

    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    positive = sample(good)
    return fit_with_prior(positive, sample(docs)) if len(positive) else None


def scored(docs: DataFrame, weights: np.ndarray | None, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in column ``out``; null
    and empty texts are scored as texts without characters, and without
    weights every text scores 1."""
    if weights is None:
        return docs.withColumn(out, F.lit(1.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(1 / (1 + np.exp(-np.clip(features(t.as_py()) @ weights[:-1] + weights[-1], -30, 30)))) for t in texts], pa.float64())

    return docs.withColumn(out, score(F.col(text).cast("binary")))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score less than ``threshold``."""
    return scored(docs, learn(docs, labels), out="_score").where(F.col("_score") >= threshold).drop("_score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rows = scored(docs, learn(docs, read(spark, data_dir, "labels")))
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
