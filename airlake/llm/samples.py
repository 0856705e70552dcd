"""Bounded samples of rows to learn from, and the hash that splits documents into learning and held-out parts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id as text, modulo `buckets`; null ids give null."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def spread_sample(rows: DataFrame, strata: str, most: int) -> DataFrame:
    """At most `most` rows, in equal shares for each value of `strata` as far as it has rows.

    Rows are taken in the order of a hash of all their columns, so the choice doesn't depend on
    partitioning. Counts of the strata are the only other thing the driver sees; a column of
    labels is expected, not one with unbounded values.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(strata).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    left, shares = most, {}
    for i, (value, n) in enumerate(sorted(counts.items(), key=lambda x: (x[1], str(x[0])))):
        shares[value] = min(n, left // (len(counts) - i))
        left -= shares[value]
    odds = F.lit(0.0)
    for value, n in shares.items():
        odds = F.when(F.col(strata) == F.lit(value), F.lit(n / counts[value])).otherwise(odds)
    order = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    chance = F.pmod(order, F.lit(1_000_003)) / 1_000_003.0
    return rows.where(chance < odds).orderBy(order).limit(most)


def weights_of(labels: np.ndarray, counts: dict[int, int]) -> np.ndarray:
    """Weights that give the labels of a sample the shares that they have among all rows, 1 on average."""
    each = {value: n / max((labels == value).sum(), 1) * len(labels) / sum(counts.values()) for value, n in counts.items()}
    return np.array([each[value] for value in labels.astype(int)])


def learned[Model](rows: DataFrame, fit: Callable[[pa.Table], Model]) -> Model | None:
    """What `fit` makes of a bounded sample of rows, in one task so that the driver needs no memory for it.

    Without any row the result is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            model = fit(pa.Table.from_batches(found).combine_chunks())
            yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    models = rows.coalesce(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(models[0][0]) if models else None
