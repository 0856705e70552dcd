"""Log probabilities of texts under a word-pair language model with deleted interpolation.

The chance of a word after another mixes three estimates: how often the pair occurs among all pairs
that start with the first word, how often the word occurs at all, and an even share for every word.
Their weights depend on how often the first word was seen. Expectation-maximisation learns them on
documents whose own counts are taken out of the totals.

Documents are packed into blocks of a few million tokens. A block asks for the totals of its distinct
words and pairs only, each once, so that the most frequent pair costs no more than any other. Requests
are dealt out by hash; the task that gets a share of the hashes adds up all blocks' counts and answers
each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.samples import bucket
from airlake.llm.text import text_runs, token_hashes, tokens
from airlake.session import brief_shuffles, run_dir, settings

_BLOCK = 2_000_000
_SHARE = 3_000_000
_RUN = 200_000
_BUCKETS = 24
#: Stands for the end of a text, and for what comes before its first word.
_END = np.uint64(2)
_SCORES = "row long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: Rows are large, so fewer of them than usual pass between Spark and Python at once.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_BLOCK_COLUMNS = "block long, docs array<long>, learn array<boolean>, sizes array<int>, words binary, sequence binary"


def _block(rows: list[tuple[int | None, bool, np.ndarray]]) -> dict:
    """Pack documents: their distinct token hashes, and the tokens as positions among these."""
    words, sequence = np.unique(np.concatenate([r[2] for r in rows]), return_inverse=True)
    return {"block": uuid.uuid4().int >> 65, "docs": [r[0] for r in rows], "learn": [r[1] for r in rows],
            "sizes": [len(r[2]) for r in rows], "words": words.tobytes(), "sequence": sequence.astype(np.int32).tobytes()}


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (row, learn, text) as blocks."""
    kind = pa.schema([("block", pa.int64()), ("docs", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                      ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("sequence", pa.binary())])
    rows, size = [], 0
    for batch in batches:
        ids, learn = batch["row"].to_pylist(), batch["learn"].to_pylist()
        for first, last, data, offsets in text_runs(batch["text"]):
            found = tokens(data, offsets)
            hashes = token_hashes(data, found) | np.uint64(1)
            for row in range(first, last):
                own = np.append(hashes[found.bounds[row - first]:found.bounds[row - first + 1]], _END)
                rows.append((ids[row], learn[row], own))
                size += len(own)
                if size >= _BLOCK:
                    yield pa.RecordBatch.from_pylist([_block(rows)], kind)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist([_block(rows)], kind)


class _Grams:
    """A block's tokens, and its distinct words and pairs by hash."""

    def __init__(self, block: dict):
        self.words = np.frombuffer(block["words"], np.uint64)
        self.word = np.frombuffer(block["sequence"], np.int32)
        self.sizes, learn = np.array(block["sizes"], np.int64), np.array(block["learn"], bool)
        self.learn = np.repeat(learn, self.sizes)
        self.before = np.append(np.searchsorted(self.words, _END).astype(np.int32), self.word[:-1])
        pairs = self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]
        pairs ^= pairs >> np.uint64(31)
        pairs *= np.uint64(0xFF51AFD7ED558CCD)
        self.pairs, pair = np.unique(pairs, return_inverse=True)
        self.pair = pair.astype(np.int32)

    def runs(self) -> Iterator[tuple[slice, slice]]:
        """Runs of whole documents, and of their tokens, that are short enough for many figures a token."""
        ends = np.cumsum(self.sizes)
        first = start = 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, start + _RUN, "right")))
            yield slice(first, last), slice(start, int(ends[last - 1]))
            first, start = last, int(ends[last - 1])

    def requests(self, shares: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Kind, share, hashes and the learning documents' own counts, for each share of the hashes."""
        for kind, (hashes, index) in enumerate(((self.words, self.word), (self.pairs, self.pair))):
            counts = np.bincount(index[self.learn], minlength=len(hashes)).astype(np.int32)
            cuts = np.searchsorted(hashes >> np.uint64(32), np.arange(shares + 1) * 2**32 // shares)
            for share, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                if a < b:
                    yield kind, share, hashes[a:b].tobytes(), counts[a:b].tobytes()


def _answers(requests: pd.DataFrame) -> pd.DataFrame:
    """Add up one share's counts and answer each block; the first row has the share's words and tokens."""
    hashes = [np.frombuffer(h, np.uint64) for h in requests["hashes"]]
    distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(which, np.concatenate([np.frombuffer(c, np.int32) for c in requests["counts"]]), len(distinct))
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    first, is_word = np.arange(len(hashes)) == 0, requests["kind"].iloc[0] == 0
    return pd.DataFrame({"block": requests["block"], "kind": requests["kind"], "share": requests["share"],
                         "totals": [t.astype(np.int64).tobytes() for t in np.split(totals[which], cuts)],
                         "n_words": first * int(is_word * (totals > 0).sum()), "n_tokens": first * int(is_word * totals.sum())})


def _counts(answers: pd.DataFrame, kind: int) -> np.ndarray:
    own = answers[answers["kind"] == kind].sort_values("share")["totals"]
    return np.concatenate([np.frombuffer(t, np.int64) for t in own])


def _level(seen: np.ndarray) -> np.ndarray:
    """The weights' bucket by how often a context was seen."""
    return np.minimum(np.ceil(np.log2(seen + 1)), _BUCKETS - 1).astype(np.int64)


def _half_powers(share: np.ndarray) -> np.ndarray:
    """Estimates as half powers of two; 999 stands for zero."""
    with np.errstate(divide="ignore"):
        return np.where(share > 0, np.round(-2 * np.log2(share)), 999).astype(np.int64)


def _held_out_cells(block: dict, answers: pd.DataFrame, n_tokens: int) -> pd.DataFrame:
    """How many of a block's learning tokens have which estimates, without their own document's counts."""
    grams, found = _Grams(block), []
    words, pairs = _counts(answers, 0), _counts(answers, 1)
    for docs, run in grams.runs():
        sizes, learn = grams.sizes[docs], grams.learn[run]
        doc = np.repeat(np.arange(len(sizes)), sizes)

        def others(index: np.ndarray, totals: np.ndarray) -> np.ndarray:
            _, which, own = np.unique(doc << 32 | index, return_inverse=True, return_counts=True)
            return np.maximum(totals[index] - own[which], 0)[learn]

        context, word, pair = others(grams.before[run], words), others(grams.word[run], words), others(grams.pair[run], pairs)
        rest = np.maximum(n_tokens - sizes[doc][learn], 1)
        cells = pd.DataFrame({"level": _level(context), "pair": _half_powers(pair / np.maximum(context, 1)), "word": _half_powers(word / rest)})
        found.append(cells.value_counts().rename("n").reset_index())
    return pd.concat(found).groupby(["level", "pair", "word"], as_index=False).sum()


def mixture_weights(cells: pd.DataFrame, n_words: int, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and even estimates for each level, by expectation-maximisation.

    Every level starts from two tokens that favour words, so levels without tokens have weights too.
    """
    weights = np.tile([0.0, 0.9, 0.1], (_BUCKETS, 1))
    for level, own in cells.groupby("level"):
        share = [np.where(own[c] == 999, 0.0, 2.0 ** (-own[c] / 2)) for c in ("pair", "word")]
        share, n = np.stack([*share, np.full(len(own), 1 / (n_words + 1))], 1), own["n"].to_numpy(float)
        mix = np.full(3, 1 / 3)
        for _ in range(rounds):
            part = share * mix
            mix = (part / part.sum(1, keepdims=True) * n[:, None]).sum(0) + [0, 1, 1]
            mix /= mix.sum()
        weights[level] = mix
    return weights


def _scored(block: dict, answers: pd.DataFrame, n_tokens: int, n_words: int, weights: np.ndarray) -> pd.DataFrame:
    """Log probabilities of a block's documents."""
    grams = _Grams(block)
    words, pairs = _counts(answers, 0), _counts(answers, 1)
    single = np.log10((words + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
    found = []
    for docs, run in grams.runs():
        context, word = words[grams.before[run]], words[grams.word[run]]
        mix = weights[_level(context)]
        chance = (mix[:, 0] * pairs[grams.pair[run]] / np.maximum(context, 1) + mix[:, 1] * word / max(n_tokens, 1) + mix[:, 2] / (n_words + 1))
        starts = np.cumsum(grams.sizes[docs]) - grams.sizes[docs]
        found.append([np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), single[grams.word[run]], np.log10(chance))])
    known, base, score = map(np.concatenate, zip(*found, strict=True))
    return pd.DataFrame({"row": block["docs"], "n_tokens": grams.sizes, "n_known": known, "train_tokens": n_tokens, "base_score": base, "score": score})


def log_probabilities(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Log10 probability of every text, learned from the rows for which `learn` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in learning), train_tokens,
    base_score (single words with 0.1 added to each count) and score. Words are separated by ASCII
    white space and A-Z are lower-cased. A null text is an empty one. All rows are counted and scored,
    one result for each; ids must be numbers and may repeat or be null. If nothing is learned, every
    token has the probability 1.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    rows = docs.select(F.col(doc_id).cast("long").alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    # With a file for each block, no task holds more than one, however many it writes or reads.
    rows.mapInArrow(_packed, _BLOCK_COLUMNS).write.option("maxRecordsPerFile", 1).parquet(f"{folder}/blocks", compression="zstd")
    blocks = spark.read.schema(_BLOCK_COLUMNS).parquet(f"{folder}/blocks")
    size, n_blocks = blocks.agg(F.coalesce(F.sum(F.octet_length("sequence")), F.lit(0)), F.count(F.lit(1))).first()
    shares = max(1, size // 4 // _SHARE)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                asked = [(block["block"], *r) for r in _Grams(block).requests(shares)]
                for k in range(0, len(asked), 64):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*asked[k:k + 64], strict=True)],
                                                     ["block", "kind", "share", "hashes", "counts"])

    # Twice as many tasks as blocks or shares: few get more than one, whatever the size of the collection.
    with brief_shuffles(spark), settings(spark, _SMALL_BATCHES):
        requests = blocks.mapInArrow(ask, "block long, kind long, share long, hashes binary, counts binary")
        (requests.repartition(4 * shares, "kind", "share").groupBy("kind", "share").applyInPandas(_answers, "block long, kind long, share long, totals binary, n_words long, n_tokens long")
         .write.parquet(f"{folder}/answers", compression="zstd"))
    answers = spark.read.schema("block long, kind long, share long, totals binary, n_words long, n_tokens long").parquet(f"{folder}/answers")
    n_words, n_tokens = (x or 0 for x in answers.agg(F.sum("n_words"), F.sum("n_tokens")).first())

    def each(some: DataFrame, work: Callable[[dict, pd.DataFrame], pd.DataFrame], columns: str) -> DataFrame:
        def run(_: tuple, block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
            return work(block.to_dict("records")[0], own) if len(block) else pd.DataFrame()
        own, tasks = answers.select("block", "kind", "share", "totals"), max(1, 2 * n_blocks)
        return (some.repartition(tasks, "block").groupBy("block").cogroup(own.repartition(tasks, "block").groupBy("block"))
                .applyInPandas(run, columns))

    with brief_shuffles(spark), settings(spark, _SMALL_BATCHES):
        cells = each(blocks, lambda block, own: _held_out_cells(block, own, n_tokens), "level long, pair long, word long, n long")
        weights = mixture_weights(cells.groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas(), n_words)
        (each(blocks, lambda block, own: _scored(block, own, n_tokens, n_words, weights), _SCORES)
         .write.parquet(f"{folder}/scores"))
    return spark.read.schema(_SCORES).parquet(f"{folder}/scores").withColumnRenamed("row", "doc_id")


def document_log_probabilities(spark, sf_dir: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    kept = bucket(F.col("doc_id"), 10) != 0
    scored = log_probabilities(spark.read.parquet(f"{sf_dir}/documents.parquet"), kept)
    held_out = F.coalesce(bucket(F.col("doc_id"), 10) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
