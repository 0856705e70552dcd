"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

Fingerprints that differ by few bits agree in some of their segments, but for one bit at most. Each
segment's values are a table; a fingerprint looks up its own value and those one bit away, and whole
distances are checked on what it meets. The more fingerprints there are, the more bits a segment has,
so that few unrelated ones share a value.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.components import components
from airlake.llm.text import LOWER, text_runs, tokens
from airlake.session import ensure_checkpoint_dir


def _majority(hashes: list[int]) -> int:
    """The bits that more than half of the hashes have set."""
    counts, part = np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(hashes), part):
        bits = np.unpackbits(np.array(hashes[i:i + part], ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(column: pa.Array, shingle: int = 4) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles, as signed numbers.

    Every shingle counts as often as it occurs. Texts with fewer words give one shingle of all
    their words; texts without words (null ones too) give zero.
    """
    out = np.zeros(len(column), np.uint64)
    digest = xxhash.xxh64_intdigest
    for first, _, data, offsets in text_runs(column):
        found = tokens(data, offsets)
        lengths = found.ends - found.starts + 1
        ends = np.cumsum(lengths)
        index = np.repeat(found.starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        padded = LOWER[np.append(data, 32)][index]
        padded[ends - 1] = 32
        plain, starts, ends = padded.tobytes(), (ends - lengths).tolist(), (ends - 1).tolist()
        bounds = found.bounds.tolist()
        for row, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False), first):
            if a < b:
                size = min(shingle, b - a)
                spans = zip(starts[a:b - size + 1], ends[a + size - 1:b], strict=True)
                out[row] = _majority([digest(plain[i:j], 42) for i, j in spans])
    return out.view(np.int64)


def fingerprint_of(text: Column, shingle: int = 4) -> Column:
    """Column with the SimHash of a text column."""
    return F.arrow_udf(lambda column: pa.array(fingerprints(column, shingle)), "long")(text)


def segments(distance: int, count: int, crowd: float = 64) -> list[list[int]]:
    """The bits of each segment, for `count` fingerprints and links of up to `distance` differing bits.

    Of distance // 2 + 1 parts of a fingerprint, one differs by one bit or none. If these are so short
    that more than `crowd` random fingerprints share a value, segments are joined from k of
    distance + k - 1 parts: some k of them differ by one bit or none together. Every choice finds all
    links; those with more than 64 segments aren't taken, so for large distances values may stay short.
    """
    choices = [(distance // 2 + 1, 1), *((distance + k - 1, k) for k in range(2, 6) if distance and comb(distance + k - 1, k) <= 64)]
    width = lambda choice: choice[1] * (64 // choice[0])
    parts, joined = next((c for c in choices if count <= crowd * 2.0 ** width(c)), max(choices, key=width))
    edges = [64 * i // parts for i in range(parts + 1)]
    return [[bit for i in chosen for bit in range(edges[i], edges[i + 1])] for chosen in combinations(range(parts), joined)]


def _flag(bits: list[int]) -> int:
    """A signed number with these bits set."""
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def _table(marks: DataFrame, keys: list[list[int]]) -> DataFrame:
    """A row for each fingerprint and segment, with the segment's value."""
    values = [F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(F.lit(_flag(bits))).alias("value")) for i, bits in enumerate(keys)]
    return marks.select("*", F.inline(F.array(*values)))


def _probes(marks: DataFrame, keys: list[list[int]]) -> DataFrame:
    """The values to look up: each segment's own, and those with one more bit set.

    Of two values that differ by one bit, the one without it reaches the other.
    """
    single = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_flag([b])) for b in bits]) for bits in keys])
    table = _table(marks, keys).withColumn("bit", F.explode(F.filter(single[F.col("segment")], lambda b: F.col("value").bitwiseAND(b) == 0)))
    return table.withColumn("value", F.col("value").bitwiseOR(F.col("bit")))


def _near(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def fingerprint_groups(marks: DataFrame, distance: int = 4, crowd: float = 64) -> DataFrame:
    """Groups of fingerprints linked by at most `distance` differing bits: (fingerprint, group).

    `marks` has one row for each distinct fingerprint; fingerprints without a link are left out. More than
    `crowd` random ones should not share a segment's value, see :func:`segments`.
    Groups are not spelled out in pairs: each fingerprint is first tied to the lowest one near it that
    shares a segment value with it, and then only links between different ones of these are added.
    """
    keys = segments(distance, marks.count(), crowd)
    table = _table(marks, keys)
    lowest = table.groupBy("segment", "value").agg(F.min("fingerprint").alias("low")).checkpoint()
    near = F.when(_near("low", "fingerprint", distance), F.col("low"))
    first = table.join(lowest, ["segment", "value"]).groupBy("fingerprint").agg(
        F.coalesce(F.min(near), "fingerprint").alias("first")).checkpoint()
    table = _table(first, keys).select("segment", "value", F.col("fingerprint").alias("other"), F.col("first").alias("other_first"))
    probes = _probes(first, keys).select("segment", "value", "fingerprint", "first")
    apart = (F.col("first") != F.col("other_first")) & _near("fingerprint", "other", distance)
    meets = (probes["segment"] == table["segment"]) & (probes["value"] == table["value"])
    links = probes.join(table, meets & apart).select("first", "other_first").distinct()
    found = components(links.union(first.select("fingerprint", "first")))
    return found.select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))


def _with_components(marks: DataFrame, distance: int) -> DataFrame:
    """Add component_id, the smallest doc_id reachable, to rows with doc_id and fingerprint."""
    firsts = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = firsts.join(fingerprint_groups(firsts.select("fingerprint"), distance), "fingerprint", "left")
    groups = groups.withColumn("group", F.coalesce("group", "fingerprint")).checkpoint()
    names = groups.groupBy("group").agg(F.min("first").alias("component_id")).checkpoint()
    return marks.join(groups.join(names, "group").select("fingerprint", "group", "component_id").checkpoint(), "fingerprint")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """Fingerprint and component of every document: (doc_id, fingerprint, component_id).

    Documents link when their fingerprints differ by at most `distance` bits; a component is named
    by the smallest doc_id it holds. There is one row for each input row. A row with a null id takes
    part, but names its component (as null) only if no row in it has an id. Texts without words all
    have the fingerprint zero and link like any others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = docs.select(F.col(doc_id).alias("doc_id"), fingerprint_of(F.col(text), shingle).alias("fingerprint"))
    return _with_components(marks.checkpoint(), distance).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4,
                     distance: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate component, that with the smallest doc_id.

    Of rows that repeat this id, the one whose text has the smallest hash stays. A component whose
    ids are all null keeps one row in the same way. Columns stay as they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        fingerprint_of(F.col(text), shingle).alias("fingerprint")).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = _with_components(marks, distance).groupBy("group").agg(F.min(order).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash")).checkpoint()
    out = docs.join(kept, docs[doc_id].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs[text]) == kept["kept_hash"]), "left_semi")
    repeated = marks.groupBy("doc_id", "text_hash").count().where("count > 1")
    return out if repeated.isEmpty() else out.dropDuplicates([doc_id, text])


def duplicate_components(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, with fingerprints in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
