"""Text quality scores by positive-unlabelled learning.

Trusted good texts are the positives; everything else on the web is
unlabelled and holds good and bad texts alike.  A logistic model over byte
frequencies and word and line shapes minimises the non-negative unbiased
risk: the loss of positives, weighted by the share of good texts among the
unlabelled (the class prior), plus the loss of the unlabelled as negatives
after the positives' part in it is taken off; that difference may not fall
below zero.  The prior is estimated from a first model that tells positives
from unlabelled texts: over the texts it ranks highest, the unlabelled are as
frequent as the positives times the prior.

Only the fit uses a sample, of at most ``MAX_ROWS`` rows drawn by a hash of
``doc_id``; every document is scored.

Defined cases: NULL and empty texts are scored as a text without characters;
repeated labels count once and a document is trusted if any of them is 1;
without any trusted text all scores are 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.joins import bounded_broadcast
from salesmart.llm.documents import learnable, map_arrow, read_table, texts

MAX_ROWS = 20_000
# Ids fall into this many classes, of which a draw takes a share.
DRAWS = 1_000_000_000
THRESHOLD = 0.3


def text_features(text: str) -> np.ndarray:
    """Frequencies of bytes, and lengths of the text, its words and its lines."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256).astype(np.float64)
    size = max(len(data), 1)
    shares = np.append(counts[32:128], [counts[10], counts[128:].sum()]) / size
    words = data.split()
    return np.concatenate([
        np.log1p(200 * shares),
        [np.log1p(len(data)), np.log1p(size / (len(words) + 1)), np.log1p(size / (counts[10] + 1)),
         len(set(words)) / (len(words) + 1), counts[65:91].sum() / size]]).astype(np.float32)


@dataclass(frozen=True)
class Model:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def minimise(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None,
             steps: int = 600, rate: float = 0.05, decay: float = 1e-3) -> np.ndarray:
    """Weights with the least non-negative risk (Adam on the logistic loss).

    Without a prior the unlabelled are plain negatives.
    """
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        on_p, on_u = sigmoid(p @ w), sigmoid(u @ w)
        as_negative_u = u.T @ on_u / len(u)
        if prior is None:
            slope = p.T @ (on_p - 1) / len(p) + as_negative_u
        else:
            as_negative_p = p.T @ on_p / len(p)
            rest = -np.log1p(-np.minimum(on_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(on_p, 1 - 1e-12)).mean()
            negative = as_negative_u - prior * as_negative_p
            # Below zero the negative part is overfitted: step back up from it.
            slope = prior * (p.T @ (on_p - 1) / len(p)) + negative if rest >= 0 else -negative
        slope += decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of both.

    For each cut, the share of unlabelled above it over the share of positives
    above it is at most the prior plus what negatives add; the least such
    ratio with an allowance for chance is the estimate.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.95, 96))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    chance = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    of_p, of_u = above(positive), above(unlabelled)
    best = np.argmin((of_u + chance) / np.maximum(of_p, 1e-9))
    return float(np.clip(of_u[best] / of_p[best], 0.05, 0.99))


def fit(features: np.ndarray, trusted: np.ndarray) -> Model:
    """A model from features and a mark for each trusted positive."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 0.05
    x = np.clip((features - centre) / scale, -8, 8)
    positive, unlabelled = x[trusted], x[~trusted]
    if not len(positive) or not len(unlabelled):
        return Model(centre, scale, np.zeros(x.shape[1] + 1))
    # The even half fits the first model and the odd half, unseen by it, gives the prior.
    first = minimise(positive[::2], unlabelled[::2], None)
    scored = [half @ first[:-1] + first[-1] for half in (positive[1::2], unlabelled[1::2])]
    prior = estimate_prior(*scored) if len(scored[0]) and len(scored[1]) else 0.5
    return Model(centre, scale, minimise(positive, unlabelled, prior))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """A model learned from at most about ``max_rows`` of ``docs``.

    Half of them are drawn from the documents with a label of quality 1, the
    other half from all others, so that few labels in a large corpus still
    give as many trusted positives as there are.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()

    def drawn(rows: int) -> Column:
        share = min(1, max_rows / 2 / max(rows, 1))
        return F.pmod(F.xxhash64("doc_id"), F.lit(DRAWS)) < int(DRAWS * share)

    as_trusted, as_other = drawn(good.count()), drawn(docs.count())
    marks = bounded_broadcast(good.where(as_trusted | as_other).withColumn("trusted", F.lit(True)))
    chosen = (docs.select("doc_id", "text").where(as_trusted | as_other).join(marks, "doc_id", "left")
              .where(F.when(F.col("trusted"), as_trusted).otherwise(as_other)))
    rows = map_arrow(chosen, ["doc_id", "trusted"], "features array<float>",
                     lambda batch: [pa.array([text_features(text) for text in texts(batch)], pa.list_(pa.float32()))])
    found = rows.orderBy("doc_id").select("features", "trusted").toArrow()
    if not found.num_rows:
        size = len(text_features(""))
        return Model(np.zeros(size), np.ones(size), np.zeros(size + 1))
    features = np.array(found.column("features").to_pylist(), np.float64)
    return fit(features, np.array([bool(t) for t in found.column("trusted").to_pylist()]))


def score_quality(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1, higher is better) and ``predicted``."""
    def work(batch):
        found = texts(batch)
        if not found:
            return [[], []]
        score = model.score(np.stack([text_features(text) for text in found]))
        return [score, (score >= threshold).astype(np.int32)]

    return map_arrow(docs, docs.columns, "score double, predicted int", work)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    known = docs.where(learnable())
    model = learn_quality(known, read_table(spark, folder, "labels").where(learnable()))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", (~learnable()).alias("held_out"), "score", "predicted"))
