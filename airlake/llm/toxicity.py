"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

The network reads windows of words that overlap by half; a document's score comes from its most
toxic window. Each word enters through word and character inputs: how much more often the word
itself, and each of its leading character sequences, occur in documents marked toxic. These
inputs and all weights are learned in numpy from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.samples import bucket, learned, spread_sample, weights_of
from airlake.llm.text import LETTER_RUNS, row_max, span_hashes, text_runs, tokens

WINDOW, STEP, UNITS = 16, 8, 10
PREFIXES = (4, 5, 6, 7, 8, 10, 12)
INPUTS = len(PREFIXES) + 2
_BITS = 18
Weights = dict[str, np.ndarray]


@dataclass
class ToxicityModel:
    """Word and character inputs by hash bucket, the network's weights, and the final calibration."""

    odds: np.ndarray
    weights: Weights
    scale: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and of its leading bytes (words are runs of letters), and rows' bounds."""
    found = tokens(data, offsets, LETTER_RUNS)
    cuts = [np.minimum(found.starts + k, found.ends) for k in PREFIXES]
    hashes = span_hashes(data, found.starts, *cuts, found.ends)
    buckets = [(h >> np.uint64(64 - _BITS)).astype(np.int32) + (k << _BITS) for k, h in enumerate(hashes)]
    return np.stack(buckets), found.bounds


def _inputs(odds: Iterable[np.ndarray]) -> np.ndarray:
    """Network inputs of words from their log odds (an array for each input), and a last row for no word."""
    out = None
    for k, column in enumerate(odds):
        out = np.zeros((len(column) + 1, INPUTS), np.float32) if out is None else out
        np.divide(column, 3, out=out[:-1, k])
    out[-1, -1] = 1
    return out


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indices of all windows, -1 beyond a row's end, and each row's bounds in the windows."""
    n = np.diff(bounds)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STEP)), 0)
    ends = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(n)), count)
    first = bounds[row] + (np.arange(len(row)) - ends[row]) * STEP
    index = first[:, None] + np.arange(WINDOW)
    return np.where(index < bounds[row + 1][:, None], index, -1).astype(np.int32), ends


def _direction(weights: Weights, side: str, x: np.ndarray, keep: list | None) -> np.ndarray:
    """Run one direction's gated units over x (steps, windows, 3 gates); keep what learning needs."""
    u, h = weights["u" + side], np.zeros((x.shape[1], UNITS), np.float32)
    out = np.empty((len(x), x.shape[1], UNITS), np.float32)
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        gates = h @ u[:, :2 * UNITS]
        gates += x[t, :, :2 * UNITS]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        inner = h @ u[:, 2 * UNITS:]
        new = reset * inner
        new += x[t, :, 2 * UNITS:]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((t, h, update, reset, inner, new))
        h = new + update * (h - new)
        out[t] = h
    return out


def forward(weights: Weights, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The logit of each window (rows of word indices, -1 for none)."""
    steps, sides = np.ascontiguousarray(windows.T), []
    for side in "fb":
        enter = weights["w" + side]
        gates = inputs[steps] @ enter if len(inputs) > steps.size else (inputs @ enter)[steps]
        gates += weights["c" + side]
        kept = None if keep is None else keep.setdefault(side, [])
        sides.append(_direction(weights, side, gates, kept))
    h = np.concatenate(sides, 2)
    score = h @ weights["attend"]
    score[steps < 0] = -1e9
    score -= score.max(0)
    share = np.exp(score)
    share /= share.sum(0)
    pooled = np.einsum("tb,tbh->bh", share, h)
    if keep is not None:
        keep |= {"steps": steps, "h": h, "share": share, "pooled": pooled}
    return pooled @ weights["out"] + weights["bias"][0]


def gradients(weights: Weights, inputs: np.ndarray, windows: np.ndarray, slope: np.ndarray, keep: dict) -> Weights:
    """Gradients of the weights, given the loss's slope in each window's logit."""
    h, share, pooled, steps = keep["h"], keep["share"], keep["pooled"], keep["steps"]
    out = {"bias": np.array([slope.sum()]), "out": pooled.T @ slope}
    back = slope[:, None] * weights["out"]
    score = share * (np.einsum("tbh,bh->tb", h, back) - (pooled * back).sum(1))
    out["attend"] = np.einsum("tb,tbh->h", score, h)
    each = share[:, :, None] * back + score[:, :, None] * weights["attend"]
    x = inputs[steps]
    for side, part in (("f", slice(0, UNITS)), ("b", slice(UNITS, 2 * UNITS))):
        u, carried = weights["u" + side], np.zeros((len(windows), UNITS), np.float32)
        du, dw, dc = np.zeros_like(u), np.zeros_like(weights["w" + side]), np.zeros_like(weights["c" + side])
        for t, before, update, reset, inner, new in reversed(keep[side]):
            d = carried + each[t][:, part]
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (before - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            gates = np.concatenate([d_update, d_reset, d_new], 1)
            through = np.concatenate([d_update, d_reset, d_new * reset], 1)
            du += before.T @ through
            dw += x[t].T @ gates
            dc += gates.sum(0)
            carried = d * update + through @ u.T
        out |= {"u" + side: du, "w" + side: dw, "c" + side: dc}
    return out


def new_weights(seed: int = 5) -> Weights:
    """Random weights to start from."""
    draw = np.random.default_rng(seed)
    shapes = {"wf": (INPUTS, 3 * UNITS), "wb": (INPUTS, 3 * UNITS), "uf": (UNITS, 3 * UNITS), "ub": (UNITS, 3 * UNITS),
              "cf": (3 * UNITS,), "cb": (3 * UNITS,), "attend": (2 * UNITS,), "out": (2 * UNITS,), "bias": (1,)}
    return {k: (draw.standard_normal(s) * (0.3 if k[0] != "c" else 0)).astype(np.float32) for k, s in shapes.items()}


def _fit(weights: Weights, inputs: np.ndarray, windows: np.ndarray, y: np.ndarray, rounds: int, seed: int) -> None:
    """Adam on the logistic loss of the given windows."""
    draw, step = np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    for _ in range(rounds):
        for part in np.array_split(draw.permutation(len(y)), max(1, len(y) // 256)):
            keep: dict = {}
            slope = (_sigmoid(forward(weights, inputs, windows[part], keep)) - y[part]) / len(part)
            step += 1
            for k, g in gradients(weights, inputs, windows[part], slope.astype(np.float32), keep).items():
                g = g + 1e-4 * weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                size = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                weights[k] = (weights[k] - 0.01 * size).astype(np.float32)


def _log_odds(positive: np.ndarray, negative: np.ndarray, share: float) -> np.ndarray:
    """Smoothed log odds of the label, relative to its share of all documents."""
    return (np.log((positive + share) / (negative + 1 - share)) - np.log(share / (1 - share))).astype(np.float32)


def _document_inputs(top: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.stack([top, np.log1p(count), np.ones(len(top))], 1)


def _calibrated(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ w)
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        w -= np.clip(np.linalg.solve(bend, x.T @ (weight * (p - y)) + 1e-2 * w), -3, 3)
    return w


def fit(texts: pa.Array, y: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Learn from texts with labels y; `weight` says for how many documents each one stands."""
    runs = [_buckets(data, offsets) for _, _, data, offsets in text_runs(texts)]
    buckets = np.concatenate([b for b, _ in runs], 1)
    starts = np.concatenate([[0], np.cumsum([b.shape[1] for b, _ in runs])])
    bounds = np.concatenate([b[:-1] + s for (_, b), s in zip(runs, starts, strict=False)] + [starts[-1:]])
    del runs
    row = np.repeat(np.arange(len(y)), np.diff(bounds))
    size = len(buckets) << _BITS
    counts = np.zeros((2, size), np.float32)
    for column in buckets:
        seen = np.sort(row * size + column)
        seen = seen[np.append(True, seen[1:] != seen[:-1])]
        label = y[seen // size].astype(bool)
        for k in (0, 1):
            counts[k] += np.bincount(seen[label == k] % size, minlength=size)
    share = float(np.clip(y.mean(), 0.01, 0.99))
    label = y[row].astype(np.float32)
    inputs = _inputs(_log_odds(counts[1][b] - label, counts[0][b] - (1 - label), share) for b in buckets)  # without their own document
    del buckets, row, label
    windows, ends = _windows(bounds)
    full = np.flatnonzero(np.diff(ends))
    strength = np.append(inputs[:-1, :-1].sum(1), -1e9)[windows].max(1)
    weights = new_weights()
    for turn in range(3):
        top = np.array([ends[i] + strength[ends[i]:ends[i + 1]].argmax() for i in full], np.int64)
        if len(top):
            _fit(weights, inputs, windows[top], y[full].astype(np.float32), 8, turn)
            strength = np.concatenate([forward(weights, inputs, part) for part in np.array_split(windows, len(windows) // 4096 + 1)])
    x = _document_inputs(row_max(strength, ends, -5.0), np.diff(ends)) if len(y) else np.zeros((0, 3))
    return ToxicityModel(_log_odds(counts[1], counts[0], share), weights, _calibrated(x, y, weight))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> ToxicityModel:
    """Learn from the whole texts of at most `sample` documents labelled toxic or not, in equal shares.

    `docs` has doc_id and text, `labels` has doc_id and toxic. Rows with a null are left out; of an
    id's labels the largest counts. Without any row every text gets the score 0.5.
    """
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    chosen = F.broadcast(spread_sample(known, "toxic", sample))  # at most `sample` rows
    rows = docs.select("doc_id", "text").dropna().join(chosen, "doc_id").select("text", "toxic")

    def start(found: pa.Table) -> ToxicityModel:
        y = found["toxic"].to_numpy().astype(np.float64)
        return fit(found["text"].chunk(0), y, weights_of(y, shares))

    nothing = ToxicityModel(np.zeros((len(PREFIXES) + 1) << _BITS, np.float32), new_weights(), np.zeros(3))
    return learned(rows.orderBy(F.xxhash64("text")).limit(2 * sample), start) or nothing


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """The probability that each text is toxic, from all its windows."""
    out = np.empty(len(column))
    for first, last, data, offsets in text_runs(column, 1 << 17):
        buckets, bounds = _buckets(data, offsets)
        inputs = _inputs(model.odds[b] for b in buckets)
        windows, ends = _windows(bounds)
        logits = np.concatenate([forward(model.weights, inputs, part)
                                 for part in np.array_split(windows, len(windows) // 2048 + 1)])
        out[first:last] = _sigmoid(_document_inputs(row_max(logits, ends, -5.0), np.diff(ends)) @ model.scale)
    return out


def toxicity_of(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Column with the probability that the text is toxic; null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(lambda column: pa.array(score_texts(shared.value, column)), "double")(F.col(text))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Keep the documents that score below the threshold; columns stay as they are.

    A model that learned from no label can't tell documents apart, so all are kept.
    """
    if not model.scale.any():
        return docs
    return docs.where(toxicity_of(docs, model, text) < threshold)


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity_model(docs, labels.where(bucket(F.col("doc_id"), 4) != 2))
    held_out = F.coalesce(bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
