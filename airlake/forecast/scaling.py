"""Min-max scaling of the forecast features.

The statistics are two numbers per feature. They are computed with one
aggregate job, brought to the driver as a small fixed-size table (like any
fitted estimator's parameters) and applied as literals, so scaling is a
plain projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas
from airlake.functions import plus_hours, utc_literal

STATS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), False),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])


def stats_frame(filled: DataFrame, features=schemas.FEATURES) -> DataFrame:
    """One row per feature: its minimum and maximum over all rows."""
    wide = filled.agg(*[F.min(f).alias(f"{f}__min") for f in features],
                      *[F.max(f).alias(f"{f}__max") for f in features])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               F.col(f"{f}__min").cast("double").alias("min_value"),
                               F.col(f"{f}__max").cast("double").alias("max_value"))
                      for f in features])
    return wide.select(F.inline(pairs))


@dataclass(frozen=True)
class MinMaxStats:
    """Fitted per-feature minimum and maximum, in feature order."""

    features: tuple
    minimum: tuple
    maximum: tuple

    @staticmethod
    def fit(filled: DataFrame, features=schemas.FEATURES) -> "MinMaxStats":
        rows = {r["feature"]: r for r in stats_frame(filled, features).collect()}
        return MinMaxStats(tuple(features),
                           tuple(rows[f]["min_value"] for f in features),
                           tuple(rows[f]["max_value"] for f in features))

    @staticmethod
    def from_frame(stats: DataFrame) -> "MinMaxStats":
        rows = stats.collect()
        return MinMaxStats(tuple(r["feature"] for r in rows),
                           tuple(r["min_value"] for r in rows),
                           tuple(r["max_value"] for r in rows))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            list(zip(self.features, self.minimum, self.maximum)), STATS_SCHEMA)

    def span(self, feature: str) -> float:
        """``max - min``, or 1 when that is 0, so a constant feature scales to 0."""
        i = self.features.index(feature)
        lo, hi = self.minimum[i], self.maximum[i]
        if lo is None or hi is None:
            return 1.0
        r = hi - lo
        return r if r != 0 else 1.0

    def low(self, feature: str) -> float:
        value = self.minimum[self.features.index(feature)]
        return 0.0 if value is None else value

    def scale_col(self, feature: str, col=None):
        c = F.col(feature) if col is None else col
        return (c - F.lit(self.low(feature))) / F.lit(self.span(feature))

    def unscale_col(self, col, feature: str = schemas.TARGET):
        return col * F.lit(self.span(feature)) + F.lit(self.low(feature))


def scale(df: DataFrame, stats: MinMaxStats, features=None) -> DataFrame:
    """``(x - min) / range`` for each feature, unclipped; other columns unchanged."""
    out = df
    for f in (features or stats.features):
        out = out.withColumn(f, stats.scale_col(f))
    return out


def unscale(df: DataFrame, stats: MinMaxStats, column: str, target: str = schemas.TARGET,
            out: str | None = None) -> DataFrame:
    """Map a scaled target (a number or an array of numbers) back to its units."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.ArrayType):
        expr = F.transform(F.col(column), lambda v: stats.unscale_col(v, target))
    else:
        expr = stats.unscale_col(F.col(column), target)
    return df.withColumn(out or column, expr)


def expand_horizon(pred: DataFrame, as_of, values: str = "values", key: str = "city") -> DataFrame:
    """Six (or ``len(values)``) rows per key: step, time ``as_of + step`` hours, rounded AQI.

    Values round half away from zero to whole numbers (156.5 gives 157).
    ``as_of`` is a timestamp column or literal; the run's clock by default.
    """
    base = F.current_timestamp() if as_of is None else utc_literal(as_of)
    exploded = pred.select(key, F.posexplode(values).alias("_i", "_v"))
    return exploded.select(
        F.col(key).alias("city"),
        (F.col("_i") + 1).cast("int").alias("step"),
        plus_hours(base, F.col("_i") + 1).alias("timestamp"),
        F.round(F.col("_v")).cast("int").alias("aqi"))


__all__ = ["MinMaxStats", "expand_horizon", "scale", "stats_frame", "unscale"]
