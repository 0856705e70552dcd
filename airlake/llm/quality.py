"""Document quality by logistic regression on hashed word n-grams.

The weights are learned one document after another by the follow-the-regularised-leader rule, which
keeps most of them at zero. A score is a sparse dot product of a text's n-gram shares with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.samples import bucket, learned, spread_sample, weights_of
from airlake.llm.text import LETTERS_AND_MARKS, text_runs, token_hashes, tokens

BITS = 20
#: Leading features: one that is always set, and the logarithm of the number of words.
_FIXED = 2
_SCALE = 30.0


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs at each position, and rows' bounds.

    Words are runs of letters, of digits, or of other signs. A row's last word pairs with nothing, and
    all words that are repeated at once count as the same pair.
    """
    found = tokens(data, offsets, LETTERS_AND_MARKS)
    words = token_hashes(data, found)
    after = np.append(words[1:], np.uint64(0))[:len(words)]
    last = found.bounds[1:][np.diff(found.bounds) > 0] - 1
    after[last] = 0
    repeated = words == after
    pairs = (words ^ (after << np.uint64(21) | after >> np.uint64(43))) * np.uint64(0x9E3779B97F4A7C15)
    pairs[repeated] = 0
    return (np.stack([words, pairs], 1) >> np.uint64(64 - BITS)).astype(np.int64) + _FIXED, found.bounds


def _fixed(counts: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(counts)), np.log1p(counts) / 8], 1)


def learn(texts: pa.Array, y: np.ndarray, weight: np.ndarray, rounds: int = 3, rate: float = 4.0,
          sparse: float = 2e-3, smooth: float = 1e-3, seed: int = 3) -> np.ndarray:
    """Weights for the probability of label 1; `weight` says for how many documents each text stands."""
    rows = []
    for first, last, data, offsets in text_runs(texts):
        grams, bounds = _grams(data, offsets)
        fixed = _fixed(np.diff(bounds))
        for i in range(last - first):
            index, counts = np.unique(grams[bounds[i]:bounds[i + 1]], return_counts=True)
            share = counts * (_SCALE / max(2 * (bounds[i + 1] - bounds[i]), 1))
            rows.append((np.concatenate([np.arange(_FIXED), index]), np.concatenate([fixed[i], share])))
    z, n = np.zeros(_FIXED + (1 << BITS)), np.zeros(_FIXED + (1 << BITS))

    def leader(index: np.ndarray) -> np.ndarray:
        pull = z[index]
        return np.where(np.abs(pull) > sparse, (np.sign(pull) * sparse - pull) / ((1 + np.sqrt(n[index])) / rate + smooth), 0)

    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            index, x = rows[i]
            w = leader(index)
            slope = weight[i] * (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y[i]) * x
            z[index] += slope - (np.sqrt(n[index] + slope * slope) - np.sqrt(n[index])) / rate * w
            n[index] += slope * slope
    return leader(np.arange(len(z))).astype(np.float32)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> np.ndarray:
    """Learn from the whole texts of at most `sample` labelled documents, in equal shares of both labels.

    `docs` has doc_id and text, `labels` has doc_id and quality. Rows with a null are left out; of an
    id's labels the smallest counts. Without any row every text gets the score 0.5.
    """
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    chosen = F.broadcast(spread_sample(known, "quality", sample))  # at most `sample` rows
    rows = docs.select("doc_id", "text").dropna().join(chosen, "doc_id").select("text", "quality")

    def start(found: pa.Table) -> np.ndarray:
        y = found["quality"].to_numpy().astype(np.float64)
        return learn(found["text"].chunk(0), y, weights_of(y, shares))

    weights = learned(rows.orderBy(F.xxhash64("text")).limit(2 * sample), start)
    return np.zeros(_FIXED + (1 << BITS), np.float32) if weights is None else weights


def score_texts(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """The probability of good quality for each whole text."""
    out = np.empty(len(column))
    for first, last, data, offsets in text_runs(column):
        grams, bounds = _grams(data, offsets)
        counts = np.diff(bounds)
        sums = np.concatenate([[0.0], np.cumsum(weights[grams].sum(1, dtype=np.float64))])
        logit = np.diff(sums[bounds]) * _SCALE / np.maximum(2 * counts, 1) + _fixed(counts) @ weights[:_FIXED]
        out[first:last] = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return out


def quality_of(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """Column with the probability that the text is of good quality; null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return F.arrow_udf(lambda column: pa.array(score_texts(shared.value, column)), "double")(F.col(text))


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    weights = train_quality_model(docs, labels.where(bucket(F.col("doc_id"), 4) != 2))
    held_out = F.coalesce(bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
