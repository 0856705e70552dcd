"""Hourly feature series per city and the sample preparation of the forecaster.

The raw readings are first reduced to one row per city and UTC hour
(``resample_hourly``); every later step works on that series, whose size
is cities x hours and does not grow with the number of readings. Windows
over a city therefore hold at most one row per hour.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import hour_start
from airlake.session import stored


class NoEligibleCityError(RuntimeError):
    """Raised when no city has enough rows for the requested step."""


def valid_readings(rows: DataFrame) -> DataFrame:
    """Rows that carry a city and a valid event time."""
    return rows.where(F.col("city_name").isNotNull() & F.col("timestamp").isNotNull())


def resample_hourly(rows: DataFrame, features=schemas.FEATURES) -> DataFrame:
    """One row per city and UTC hour, from each city's first to its last hour.

    Each feature is the mean of its non-NULL values in the hour (NaN is
    treated as missing); empty hours are present with NULL features and
    ``readings`` 0. The readings are scanned once: each row of the hourly
    aggregate is repeated for the empty hours up to the city's next one.
    """
    valid = valid_readings(rows).withColumn("hour", hour_start("timestamp"))
    hourly = valid.groupBy("city_name", "hour").agg(
        *[F.avg(F.nanvl(F.col(f), F.lit(None).cast("double"))).alias(f) for f in features],
        F.count(F.lit(1)).alias("readings"))
    step = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.partitionBy("city_name").orderBy("hour"))
    last_empty = F.coalesce(following - step, F.col("hour"))
    spread = hourly.withColumn("_last", last_empty).select(
        "*", F.posexplode(F.sequence("hour", "_last", step)).alias("_after", "_hour"))
    measured = F.col("_after") == 0
    return spread.select("city_name", F.col("_hour").alias("hour"),
                         *[F.when(measured, F.col(f)).alias(f) for f in features],
                         F.when(measured, F.col("readings")).otherwise(0).alias("readings"))


def fill_gaps(series: DataFrame, features=schemas.FEATURES, key: str = "city_name",
              order: str = "hour") -> DataFrame:
    """Per key in time order: forward fill, then backward fill, then 0.

    Forward fill is ``last(x, ignorenulls)`` over the running frame;
    backward fill is the same over the reversed order, which stays linear
    (a frame running to the end of the partition would be re-evaluated per
    row). All features share one projection per direction, so the plan has
    two sorts, not two per feature.
    """
    fwd = Window.partitionBy(key).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    others = [c for c in series.columns if c not in features]
    clean = {f: F.nanvl(F.col(f), F.lit(None).cast("double")) for f in features}
    forward = series.select(*others, *features,
                            *[F.last(clean[f], True).over(fwd).alias(f"_ff_{f}") for f in features])
    both = forward.select(*others, *[
        F.coalesce(F.col(f"_ff_{f}"), F.last(clean[f], True).over(bwd), F.lit(0.0)).alias(f)
        for f in features])
    return both.select(*series.columns)


def make_sequences(filled: DataFrame, features=schemas.FEATURES, target: str = schemas.TARGET,
                   window: int = schemas.WINDOW_HOURS, horizon: int = schemas.HORIZON_HOURS,
                   drop_last: bool = True, key: str = "city_name",
                   order: str = "hour") -> DataFrame:
    """Stride-one samples per key: ``window`` rows of features, then ``horizon`` targets.

    A key with ``n`` rows gives ``max(0, n - window - horizon)`` samples by
    default (the last possible one is dropped, as the original trainer
    did); ``drop_last=False`` keeps it. ``x`` holds the window oldest first,
    each element the feature values in order; ``y`` the next targets.
    """
    w = Window.partitionBy(key).orderBy(order)
    need = window + horizon - 1 + (1 if drop_last else 0)
    rows = F.array(*[F.col(f).cast("double") for f in features])
    out = filled.select(
        F.col(key), F.col(order).alias("start_hour"),
        F.collect_list(rows).over(w.rowsBetween(0, window - 1)).alias("x"),
        F.collect_list(F.col(target).cast("double")).over(
            w.rowsBetween(window, window + horizon - 1)).alias("y"),
        F.lead(F.col(order), need).over(w).alias("_end"))
    return out.where(F.col("_end").isNotNull()).drop("_end")


def recent_window(series: DataFrame, n: int = schemas.WINDOW_HOURS, key: str = "city_name",
                  order: str = "hour") -> DataFrame:
    """The last ``n`` rows of each key with at least ``n`` rows, position 1 (oldest) to ``n``.

    Uses a descending ``row_number() <= n``, which plans as a per-partition
    group limit before the window.
    """
    desc = Window.partitionBy(key).orderBy(F.col(order).desc())
    ranked = series.withColumn("_rn", F.row_number().over(desc)).where(F.col("_rn") <= n)
    full = ranked.withColumn("_have", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return (full.where(F.col("_have") == n)
            .withColumn("position", (F.lit(n + 1) - F.col("_rn")).cast("int"))
            .drop("_rn", "_have"))


def with_global_position(samples: DataFrame, key: str = "city_name", order: str = "start_hour",
                         out: str = "position") -> DataFrame:
    """Number all samples 1..N in (key, order) order.

    Per-key counts (one row per key) give each key's starting offset; rows
    are numbered within their key. No window spans all samples.
    """
    counts = samples.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy(key).orderBy(order)
    numbered = samples.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(offsets, key)
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_rn", "_off"))


def split_ordered(samples: DataFrame, validation_fraction: float = 0.2, key: str = "city_name",
                  order: str = "start_hour") -> DataFrame:
    """Unshuffled split: the last ``ceil(fraction * N)`` samples in (key, order) validate."""
    numbered = with_global_position(samples, key, order)
    frac = Fraction(validation_fraction).limit_denominator(1_000_000)
    # ceil(N * p / q) in exact integer arithmetic.
    n_val = F.floor((F.col("_total") * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
                    / F.lit(frac.denominator))
    split = F.when(F.col("position") > F.col("_total") - n_val, "validation").otherwise("train")
    return numbered.withColumn("split", split).drop("_total")


def eligible_keys(df: DataFrame, min_rows: int, key: str = "city_name") -> DataFrame:
    """Keys having at least ``min_rows`` rows (a HAVING over grouped counts)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_rows).select(key))


def keep_eligible(df: DataFrame, min_rows: int = 24, key: str = "city_name") -> DataFrame:
    """Rows of keys with at least ``min_rows`` rows; fails when no key qualifies.

    The qualifying keys are written to the shared folder first, so a short
    list is broadcast and the rows aren't shuffled.
    """
    keys = stored(eligible_keys(df, min_rows, key), "eligible")
    if not keys.take(1):
        raise NoEligibleCityError(f"no {key} has at least {min_rows} rows")
    return df.join(keys, key, "left_semi")


def pick_by_seed(keys: DataFrame, seed: int, key: str = "city_name") -> DataFrame:
    """One key chosen by ``seed``: position ``seed mod n`` among the keys in name order.

    The same seed and keys always give the same choice, and seeds
    0..n-1 reach every key.
    """
    ordered = keys.withColumn("_pos", F.row_number().over(Window.orderBy(key)) - 1)
    ordered = ordered.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    return ordered.where(F.col("_pos") == F.pmod(F.lit(seed), F.col("_n"))).select(key)


def validation_count(n: int, fraction: float = 0.2) -> int:
    """Samples held out for validation from ``n``: ``ceil(fraction * n)``, exactly."""
    frac = Fraction(fraction).limit_denominator(1_000_000)
    return -(-n * frac.numerator // frac.denominator)


def concat_series(*frames: DataFrame) -> DataFrame:
    """Concatenate per-city samples or predictions by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
