"""Language identification in two steps: the language family first, then the language within it.

Families are found from the training texts: languages whose average trigram profiles are most
alike are merged until about the square root of their number is left. A linear support vector
machine per family picks the family; within it, one machine for each pair of languages votes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.samples import bucket, learned, spread_sample
from airlake.llm.text import LETTER_RUNS, LOWER, row_sums, text_runs

FEATURES = 4096
UNKNOWN = "und"
_PLAIN = np.where(LETTER_RUNS == 1, LOWER, 32).astype(np.uint32)


@dataclass
class LanguageModel:
    """Weights by trigram bucket: a column for each family, then one for each pair in a family."""

    languages: list[str]
    families: list[list[int]]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams around each letter byte, and each row's bounds in them.

    Bytes beyond the row's ends count as spaces, as does everything but letters.
    """
    plain = _PLAIN[data]
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = plain[:-1], plain[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = 32, 32
    at = np.flatnonzero(plain != 32)
    code = before[at] << np.uint32(16) | plain[at] << np.uint32(8) | after[at]
    return (code * np.uint32(2654435761)) >> np.uint32(20), np.searchsorted(at, offsets)


def _profiles(column: pa.Array) -> np.ndarray:
    """Each text's relative trigram frequencies."""
    out = np.empty((len(column), FEATURES), np.float32)
    for first, last, data, offsets in text_runs(column):
        grams, bounds = _trigrams(data, offsets)
        for row, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False), first):
            out[row] = np.bincount(grams[a:b], minlength=FEATURES) / max(b - a, 1)
    return out


def _machine(x: np.ndarray, y: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge) for y in -1 and 1; both classes weigh the same."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w, b, v, vb = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1], np.float32), 0.0
    rate = 0.5 / max(float((share * (x * x).sum(1)).sum()), 1.0)
    for _ in range(rounds):
        gap = share * np.maximum(0, 1 - y * (x @ (w + 0.9 * v) + b + 0.9 * vb)) * y
        v = 0.9 * v + rate * (gap @ x - penalty * w)
        vb = 0.9 * vb + rate * float(gap.sum())
        w, b = w + v, b + vb
    return w, b


def _grouped(means: np.ndarray) -> list[list[int]]:
    """Merge the languages with the most similar profiles until about sqrt(n) families are left."""
    mean = means - means.mean(0)
    mean /= np.maximum(np.linalg.norm(mean, axis=1, keepdims=True), 1e-12)
    alike, groups = mean @ mean.T, [[i] for i in range(len(means))]
    while len(groups) > max(1, round(len(means) ** 0.5)):
        i, j = max(combinations(range(len(groups)), 2), key=lambda p: alike[np.ix_(groups[p[0]], groups[p[1]])].mean())
        groups[i] += groups.pop(j)
    return [sorted(g) for g in groups]


def fit(rows: pa.Table) -> LanguageModel:
    """Learn from a table with text and lang."""
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    x, y = _profiles(rows["text"].chunk(0)), np.array([languages.index(n) for n in names])
    scale = 1 / (x.std(0) + x.std() * 0.3 + 1e-6) / FEATURES**0.5
    x *= scale
    families = _grouped(np.stack([x[y == k].mean(0) for k in range(len(languages))]))
    pairs = [p for group in families for p in combinations(group, 2)]
    machines = [_machine(x, np.where(np.isin(y, group), 1, -1).astype(np.float32)) if len(families) > 1
                else (np.zeros(FEATURES, np.float32), 1.0) for group in families]
    for a, b in pairs:
        own = (y == a) | (y == b)
        machines.append(_machine(x[own], np.where(y[own] == a, 1, -1).astype(np.float32)))
    weights = np.stack([w for w, _ in machines], 1) * scale[:, None]
    return LanguageModel(languages, families, pairs, weights.astype(np.float32), np.array([b for _, b in machines]))


def train_language_model(docs: DataFrame, text: str = "text", language: str = "lang",
                         sample: int = 3000) -> LanguageModel:
    """Learn from the whole texts of at most `sample` documents, the same number for each language.

    Rows without a text or language are left out. Without any row the model knows no language and
    predicts `und` everywhere.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    nothing = LanguageModel([], [], [], np.zeros((FEATURES, 0), np.float32), np.zeros(0, np.float32))
    return learned(spread_sample(rows, "lang", sample), fit) or nothing


def classify(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language and a score from 0 to 1, however long the text is."""
    best, sure = np.zeros(len(column), np.int64), np.zeros(len(column))
    n = len(model.families)
    for first, last, data, offsets in text_runs(column, 1 << 18):
        grams, bounds = _trigrams(data, offsets)
        margins = row_sums(model.weights[grams], bounds) / np.maximum(np.diff(bounds), 1)[:, None] + model.bias
        odds = 1 / (1 + np.exp(-4 * margins))
        family = margins[:, :n].argmax(1)
        votes = np.zeros((last - first, len(model.languages)))
        for k, (a, b) in enumerate(model.pairs, n):
            votes[:, a] += (odds[:, k] >= 0.5) + odds[:, k] * 1e-3
            votes[:, b] += (odds[:, k] < 0.5) + (1 - odds[:, k]) * 1e-3
        for f, group in enumerate(model.families):
            own = np.flatnonzero(family == f)
            chosen = np.array(group)[votes[np.ix_(own, group)].argmax(1)]
            best[first + own] = chosen
            sure[first + own] = odds[own, f]
            for k, (a, b) in enumerate(model.pairs, n):
                sure[first + own] *= np.where(chosen == a, odds[own, k], np.where(chosen == b, 1 - odds[own, k], 1))
    return best, sure


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Column with the predicted language and its score: struct<lang_pred string, score double>.

    Null texts and texts without a letter are `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(column: pa.Array) -> pa.Array:
        if not shared.value.languages:
            names, score = pa.array([UNKNOWN] * len(column), pa.string()), np.zeros(len(column))
        else:
            best, score = classify(shared.value, column)
            names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], fields=list(kind))

    found = F.arrow_udf(predict, "lang_pred string, score double")(F.col(text))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.col(text).rlike(r"\p{L}"), found).otherwise(unknown)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                         least: float = 0.05) -> DataFrame:
    """Drop documents without letters and those whose language no machine recognises.

    Columns stay as they are, except that nothing is added to them. If the model knows no language,
    all documents with letters are kept.
    """
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = language_of(docs, model, text)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))


def predicted_languages(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_language_model(docs.where(bucket(F.col("doc_id"), 3) != 1))
    found = docs.select("doc_id", language_of(docs, model).alias("found"))
    held_out = F.coalesce(bucket(F.col("doc_id"), 3) == 1, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score")
