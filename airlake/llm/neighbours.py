"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates keep as much of them as they can. Two such
rotations give 128-bit codes. Codes are cut into substrings, and each substring has an index of its
values. Codes within r bits of each other are close in at least one substring, so looking up all values
that near retrieves every code within the radius; the original vectors then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.session import ensure_checkpoint_dir

#: Bits of one rotation, and eight-bit substrings of a whole code.
BITS, PARTS = 64, 16


def learn_rotation(vectors: np.ndarray, rounds: int = 30, seed: int = 11) -> np.ndarray:
    """A matrix (dimensions, 64) whose signs quantise unit vectors well.

    Principal directions come first; then the rotation and the codes are fitted to each other in turn.
    Missing or further directions are random.
    """
    draw, size = np.random.default_rng(seed), vectors.shape[1]
    _, _, main = np.linalg.svd(vectors, full_matrices=False)
    extra = draw.standard_normal((size, max(0, BITS - len(main)))) / size**0.5
    base = np.concatenate([main.T, extra], 1)[:, :BITS]
    turn, _ = np.linalg.qr(draw.standard_normal((BITS, BITS)))
    plain = vectors @ base
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(plain @ turn).T @ plain)
        turn = (left @ right).T
    return base @ turn


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The code of each vector, as one byte for each substring."""
    return np.packbits(vectors @ rotation > 0, axis=1)


class CodeIndex:
    """An index of a block of codes: for each substring, the codes sorted by its value."""

    def __init__(self, block: np.ndarray):
        self.codes = block.view(np.uint64)
        self.order = [np.argsort(block[:, p], kind="stable") for p in range(PARTS)]
        self.sizes = [np.bincount(block[:, p], minlength=256) for p in range(PARTS)]

    def fetched(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that are close in some substring.

        If every one of the first `radius % PARTS + 1` substrings differs by more than
        `radius // PARTS` bits, and every other one by as many at least, codes are beyond the radius.
        """
        values, met = np.arange(256, dtype=np.uint8), np.zeros(len(self.codes), bool)
        for p in range(PARTS):
            near = np.bitwise_count(values ^ code[p]) <= radius // PARTS - (p > radius % PARTS)
            met[self.order[p][np.repeat(near, self.sizes[p])]] = True
        return np.flatnonzero(met)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes at most `radius` bits away."""
        found = self.fetched(code, radius)
        return found[np.bitwise_count(self.codes[found] ^ code.view(np.uint64)).sum(1) <= radius]


class _Block:
    """A block of vectors with its index."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.keys, self.vectors, self.rotation = keys, vectors, rotation
        self.size = np.linalg.norm(vectors, axis=1)
        self.index = CodeIndex(codes(vectors / self.size[:, None], rotation))

    def nearest(self, keys: np.ndarray, wanted: np.ndarray, radius: int, k: int) -> pd.DataFrame:
        """The nearest k vectors for each query, and all that tie with the last."""
        own_size, out = np.linalg.norm(wanted, axis=1), []
        for i, code in enumerate(codes(wanted / own_size[:, None], self.rotation)):
            found = self.index.within(code, radius)
            if len(found) < k:
                found = np.arange(len(self.keys))
            score = (self.vectors[found] @ wanted[i]) / (self.size[found] * own_size[i])
            if len(found) > k:
                near = score >= np.partition(score, len(score) - k)[len(score) - k]
                found, score = found[near], score[near]
            out.append(pd.DataFrame({"query": keys[i], "found": self.keys[found], "score": score}))
        return pd.concat(out)


def _search(batches: Iterator[pd.DataFrame], rotation: np.ndarray, radius: int, k: int) -> Iterator[pd.DataFrame]:
    """Meet each block of vectors with the queries that follow it.

    Rows (block, asked, key, vector) are sorted by block, its vectors first. A block is indexed once,
    and only it and one batch of queries are in memory.
    """
    block, at, parts = None, None, []
    for batch in batches:
        for (number, asked), rows in batch.groupby(["block", "asked"]):
            if number != at:
                block, at, parts = None, number, []
            keys, vectors = rows["key"].to_numpy(), np.stack(rows["vector"])
            if not asked:
                parts.append((keys, vectors))
            elif parts or block:
                if parts:
                    block, parts = _Block(*(np.concatenate(x) for x in zip(*parts, strict=True)), rotation), []
                yield block.nearest(keys, vectors, radius, k)


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector of the table's usual length, in double precision."""
    vector = F.col("vector").cast("array<double>")
    rows = rows.select("id", vector.alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _lowest_ids(rows: DataFrame, most: int) -> DataFrame:
    """Each distinct vector with its lowest ids; only as many of them as a result could show.

    Ids are cut down within 64 shares of a vector's rows first, so that a very common vector is
    spread over tasks.
    """
    share = F.pmod(F.xxhash64("id"), F.lit(64))
    for keys in ([F.col("vector"), share], [F.col("vector")]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    return rows.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, radius: int = 54, sample: int = 8000,
            block: int = 32768) -> DataFrame:
    """The k nearest vectors by cosine for each query: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding. A query's own id is no candidate, and rows that repeat an
    id and vector count once. Vectors that are null, zero, not finite or of an unusual length take no
    part. Ranks start at 1; ties go to the smaller id. Codes within `radius` of 128 bits are compared
    by their vectors: a larger radius finds more and costs more. Where a block has too few of them, all
    its vectors are compared, so that a query gets k results if there are as many candidates. The
    rotations are learned from at most `sample` vectors. All vectors are indexed, in blocks of at most
    about `block`; each is indexed by one task, which all queries then pass.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = _usable(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))).distinct()
    asked = _usable(queries.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))).distinct()
    known = _lowest_ids(rows, k + 1).withColumn("found", F.monotonically_increasing_id()).checkpoint()
    wanted = asked.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()).checkpoint()
    learned = known.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toPandas()["vector"]
    if not len(learned):
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    unit = np.stack(learned)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rotation = np.concatenate([learn_rotation(unit, seed=seed) for seed in (11, 12)], 1)
    # Small tables are cut finer, so that every core has a block.
    n = known.count()
    blocks = max(-(-n // block), min(spark.sparkContext.defaultParallelism, -(-n // 2048)))
    number = F.pmod(F.xxhash64("found"), F.lit(blocks)).cast("int")
    rows = known.select(number.alias("block"), F.lit(False).alias("asked"), F.col("found").alias("key"), "vector").union(
        wanted.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.lit(True), "query", "vector"))
    met = (rows.repartitionById(blocks, "block").sortWithinPartitions("block", "asked")
           .mapInPandas(lambda batches: _search(batches, rotation, radius, k + 1), "query long, found long, score double"))
    ids = met.join(known.select("found", F.explode("ids").alias("vec_id")), "found")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = ids.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best")).checkpoint()
    named = asked.join(wanted, "vector").select(F.col("id").alias("query_id"), "query").join(lists, "query")
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return named.select("query_id", F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % 50 == 0))
