"""Replays the forecaster week by week with what was known at the start of each week.

A ridge fit needs only sums of products (:mod:`airlake.forecast.ridge`), so each week adds the products of the samples that
became complete since the week before; no sample is read twice for training, however many weeks there are. The
penalty is in units of standard deviations, which makes the fits independent of any scaling.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.forecast import ridge
from airlake.functions import plus_hours, utc_date
from airlake.session import stored


def _monday(hour: Column) -> Column:
    """The Monday of the UTC week that holds an instant."""
    day = utc_date(hour)
    return F.date_sub(day, F.weekday(day))


def weekly_samples(hourly: DataFrame, window: int = schemas.WINDOW_HOURS, horizon: int = schemas.HORIZON_HOURS) -> DataFrame:
    """One row for each city and hour from which a forecast can be made.

    ``x`` holds the features of the last ``window`` hours, missing ones taken from the nearest earlier hour, else 0.
    ``y`` has the following AQI values filled in the same way and ``observed`` only measured ones; both are shorter
    at a series' end. ``week`` is the forecast's week, and ``known_from`` the first one that may train on the sample.
    """
    city = Window.partitionBy("city_name").orderBy("hour")
    known = [F.coalesce(F.last(F.nanvl(f, F.lit(None).cast("double")), True).over(city), F.lit(0.0)).alias(f) for f in schemas.FEATURES]
    filled = hourly.select("city_name", "hour", F.col(schemas.TARGET).alias("_measured"), *known)
    before, after = city.rowsBetween(1 - window, 0), city.rowsBetween(1, horizon)
    rows = filled.select(
        "city_name", "hour", F.flatten(F.collect_list(F.array(*schemas.FEATURES)).over(before)).alias("x"), F.col(schemas.TARGET).alias("last"),
        F.collect_list(schemas.TARGET).over(after).alias("y"), F.collect_list(F.struct("_measured")).over(after).alias("_after"))
    return rows.where(F.size("x") == window * len(schemas.FEATURES)).select(
        "city_name", "hour", "x", "last", "y", F.transform("_after", lambda r: r["_measured"]).alias("observed"),
        _monday(F.col("hour")).alias("week"), F.date_add(_monday(plus_hours("hour", horizon)), 7).alias("known_from"))


def _weekly_fits(samples: DataFrame, strength: float) -> dict:
    """For each week with forecasts and earlier samples: the number of these, coefficients and intercepts."""
    steps = range(schemas.HORIZON_HOURS)
    complete = samples.where(F.size("y") == schemas.HORIZON_HOURS).select(
        "known_from", array_to_vector("x").alias("features"), *[F.col("y")[i].alias(f"label_{i}") for i in steps])
    ready = sorted(r[0] for r in complete.select("known_from").distinct().collect())
    added = [(week, ridge.products(complete.where(F.col("known_from") == week), [f"label_{i}" for i in steps])) for week in ready]
    fits = {}
    for week in sorted(r[0] for r in samples.select("week").distinct().collect()):
        earlier = [found for start, found in added if start <= week]
        if earlier:
            total = reduce(ridge.merged, earlier)
            fits[week] = total.n, *ridge.solve(total, strength)
    return fits


def backtest(hourly: DataFrame, strength: float = 0.001) -> DataFrame:
    """Per week and hours ahead: training samples, judged values, and the mean absolute errors of the model and of persistence.

    All forecasts of a week (from Monday, UTC) come from one model for all cities, trained on the samples that lie wholly before
    it. A value is judged if its hour has a measured AQI.
    """
    samples = stored(weekly_samples(hourly), "backtest")
    fits = _weekly_fits(samples, strength)

    def predict(weeks: pa.Array, x: pa.Array) -> pa.Array:
        numbers = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        out, own = np.zeros((len(x), schemas.HORIZON_HOURS)), np.array(weeks.to_pylist(), dtype=object)
        for week in set(own):
            _, coefficients, intercepts = fits[week]
            out[own == week] = numbers[own == week] @ coefficients.T + intercepts
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, out.shape[1], dtype=np.int32), out.ravel())

    sizes = samples.sparkSession.createDataFrame([(week, fit[0]) for week, fit in fits.items()], "week date, n_train long")
    tested = samples.join(sizes, "week").withColumn("forecast", F.arrow_udf(predict, "array<double>")("week", "x"))
    values = tested.select("week", "n_train", "last", "forecast", F.posexplode("observed").alias("i", "value")).where(F.col("value").isNotNull())
    return values.groupBy("week", (F.col("i") + 1).alias("step")).agg(
        F.first("n_train").alias("n_train"), F.count("value").alias("n_test"),
        F.avg(F.abs(F.get("forecast", F.col("i")) - F.col("value"))).alias("mae"), F.avg(F.abs(F.col("last") - F.col("value"))).alias("persistence_mae"))
