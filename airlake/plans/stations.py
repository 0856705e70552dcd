"""Health of stations, forecasts, layers and poll cycles: jobs that find what to repair or to warn about."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions import geo_at, hour_start, measurement, parse_utc, utc_date
from airlake.operators import ingest
from airlake.operators.series import valid_readings
from airlake.plans.serving import archive
from airlake.session import run_dir, stored
from airlake.sources import read_table


def _readings(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    """Archive rows with a city and a valid time, and the columns asked for."""
    rows = archive(spark, data_dir).select("city_name", parse_utc("fetch_timestamp").alias("timestamp"), *columns)
    return valid_readings(rows)


def red_band_streaks(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Per station, its longest run of consecutive poll cycles with an AQI in the red band, and the run's start.

    A city's cycles are the times at which any of its stations reported. A cycle without a reading of
    the station ends its run; of equally long runs the earliest counts.
    """
    rows = _readings(spark, data_dir, "idx", "aqi")
    in_time = Window.partitionBy("city_name").orderBy("timestamp")
    cycles = rows.select("city_name", "timestamp").distinct().withColumn("cycle", F.row_number().over(in_time))
    red = rows.where(F.col("idx").isNotNull() & (F.col("aqi") >= threshold)).select("city_name", "idx", "timestamp").distinct()
    of_station = Window.partitionBy("city_name", "idx").orderBy("timestamp")
    runs = (red.join(cycles, ["city_name", "timestamp"])
            .withColumn("run", F.col("cycle") - F.row_number().over(of_station))
            .groupBy("city_name", "idx", "run")
            .agg(F.count("cycle").alias("cycles"), F.min("timestamp").alias("started_at")))
    earliest_of_longest = F.struct("cycles", -F.unix_micros("started_at"))
    return runs.groupBy("city_name", "idx").agg(
        F.max("cycles").alias("cycles"), F.max_by("started_at", earliest_of_longest).alias("started_at"))


RED_BAND_STREAKS_SQL = """
WITH r AS (
  SELECT city_name, idx, aqi, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS ts FROM reading_archive WHERE city_name IS NOT NULL),
c AS (
  SELECT city_name, ts, row_number() OVER (PARTITION BY city_name ORDER BY ts) AS cycle
  FROM (SELECT DISTINCT city_name, ts FROM r WHERE ts IS NOT NULL)),
s AS (SELECT city_name, idx, ts FROM r WHERE idx IS NOT NULL GROUP BY city_name, idx, ts HAVING max(aqi) >= 100),
n AS (
  SELECT s.city_name, s.idx, s.ts, c.cycle - row_number() OVER (PARTITION BY s.city_name, s.idx ORDER BY s.ts) AS run
  FROM s JOIN c ON s.city_name = c.city_name AND s.ts = c.ts),
g AS (SELECT city_name, idx, count(*) AS cycles, min(ts) AS started_at FROM n GROUP BY city_name, idx, run)
SELECT city_name, idx, cycles, started_at FROM g
QUALIFY row_number() OVER (PARTITION BY city_name, idx ORDER BY cycles DESC, started_at) = 1"""


def station_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how far its hourly mean AQI lies from that of the city's other stations, to find faulty sensors.

    Hours in which no other station of the city reported are left out.
    """
    rows = _readings(spark, data_dir, "idx", "aqi").where(F.col("idx").isNotNull() & F.col("aqi").isNotNull())
    hourly = rows.groupBy("city_name", "idx", hour_start("timestamp").alias("hour")).agg(F.avg("aqi").alias("own"))
    same_hour = Window.partitionBy("city_name", "hour")
    compared = (hourly.withColumn("stations", F.count("own").over(same_hour))
                .withColumn("total", F.sum("own").over(same_hour))
                .where("stations > 1")
                .withColumn("others", (F.col("total") - F.col("own")) / (F.col("stations") - 1)))
    return compared.groupBy("city_name", "idx").agg(
        F.count("own").alias("hours"), F.avg("own").alias("mean_aqi"), F.avg("others").alias("others_aqi"),
        F.avg(F.abs(F.col("own") - F.col("others"))).alias("mean_deviation"))


STATION_DEVIATION_SQL = """
WITH h AS (
  SELECT city_name, idx, date_trunc('hour', TRY_CAST(fetch_timestamp AS TIMESTAMP)) AS hour, avg(aqi) AS own
  FROM reading_archive
  WHERE city_name IS NOT NULL AND idx IS NOT NULL AND aqi IS NOT NULL AND TRY_CAST(fetch_timestamp AS TIMESTAMP) IS NOT NULL
  GROUP BY ALL),
o AS (
  SELECT a.city_name, a.idx, a.hour, a.own, avg(b.own) AS others
  FROM h a JOIN h b ON a.city_name = b.city_name AND a.hour = b.hour AND a.idx <> b.idx GROUP BY ALL)
SELECT city_name, idx, count(*) AS hours, avg(own) AS mean_aqi, avg(others) AS others_aqi, avg(abs(own - others)) AS mean_deviation
FROM o GROUP BY city_name, idx"""


def measurement_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how many minutes old its measurements are when polled, to find stations that stopped measuring.

    Only measurement times with a UTC offset count. Equal instants are one measurement.
    """
    iso = F.col("time.iso")
    dated = iso.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$")
    rows = (_readings(spark, data_dir, "idx", F.when(dated, F.try_to_timestamp(iso)).alias("measured"))
            .where(F.col("idx").isNotNull() & F.col("measured").isNotNull())
            .withColumn("age", (F.unix_micros("timestamp") - F.unix_micros("measured")).cast("decimal(20,0)")))
    measured = rows.groupBy("city_name", "idx", "measured").agg(
        F.count("age").alias("readings"), F.sum("age").alias("total"), F.max("age").alias("oldest"))
    minute = 60e6
    return measured.groupBy("city_name", "idx").agg(
        F.sum("readings").alias("readings"), F.count("measured").alias("measurements"), F.max("measured").alias("newest"),
        (F.sum("total").cast("double") / F.sum("readings") / minute).alias("mean_age"),
        (F.max("oldest").cast("double") / minute).alias("max_age"))


MEASUREMENT_AGE_SQL = r"""
WITH r AS (
  SELECT city_name, idx, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS ts,
         CASE WHEN regexp_matches(time.iso, '(Z|[+-]\d\d:\d\d)$') THEN TRY_CAST(time.iso AS TIMESTAMPTZ) END AT TIME ZONE 'UTC' AS measured
  FROM reading_archive WHERE city_name IS NOT NULL AND idx IS NOT NULL)
SELECT city_name, idx, count(*) AS readings, count(DISTINCT measured) AS measurements, max(measured) AS newest,
       avg(epoch_us(ts) - epoch_us(measured)) / 60e6 AS mean_age, max(epoch_us(ts) - epoch_us(measured)) / 60e6 AS max_age
FROM r WHERE ts IS NOT NULL AND measured IS NOT NULL GROUP BY city_name, idx"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stream's hourly rows with the same hours of the archive and show where the two disagree.

    Compared are the hours that both layers span. If one of them is empty, there are none.
    """
    batch = stored(_readings(spark, data_dir, "aqi").groupBy("city_name", hour_start("timestamp").alias("window_start")).agg(
        F.count("timestamp").alias("batch_count"), F.avg("aqi").alias("batch_aqi"),
        F.max("aqi").alias("batch_max"), F.min("aqi").alias("batch_min"), F.lit(True).alias("in_batch")), "hours")
    speed = read_table(spark, data_dir, "hourly_store").select(
        "city_name", "window_start", F.col("record_count").alias("speed_count"), F.col("avg_aqi").alias("speed_aqi"),
        F.col("max_aqi").alias("speed_max"), F.col("min_aqi").alias("speed_min"), F.lit(True).alias("in_speed"))
    hour = F.unix_micros("window_start")
    spans = [layer.agg(F.min(hour), F.max(hour)).first() for layer in (batch, speed)]
    if None in spans[0] or None in spans[1]:
        first, last = 1, 0
    else:
        first, last = max(s[0] for s in spans), min(s[1] for s in spans)
    both = batch.where(hour.between(first, last)).join(speed.where(hour.between(first, last)), ["city_name", "window_start"], "full")
    agree = (F.col("speed_count").eqNullSafe(F.col("batch_count")) & F.col("speed_max").eqNullSafe(F.col("batch_max"))
             & F.col("speed_min").eqNullSafe(F.col("batch_min")))
    status = (F.when(F.col("in_batch").isNull(), "speed_only").when(F.col("in_speed").isNull(), "batch_only")
              .when(agree, "same").otherwise("differs"))
    return both.select("city_name", "window_start", status.alias("status"), "speed_count", "batch_count", "speed_aqi", "batch_aqi")


LAYER_RECONCILIATION_SQL = """
WITH b AS (
  SELECT city_name, date_trunc('hour', TRY_CAST(fetch_timestamp AS TIMESTAMP)) AS hour, count(*) AS n, avg(aqi) AS mean,
         max(aqi) AS hi, min(aqi) AS lo
  FROM reading_archive WHERE city_name IS NOT NULL AND TRY_CAST(fetch_timestamp AS TIMESTAMP) IS NOT NULL GROUP BY ALL),
s AS (
  SELECT city_name, CAST(window_start AS TIMESTAMP) AS hour, record_count AS n, avg_aqi AS mean, max_aqi AS hi, min_aqi AS lo
  FROM hourly_store),
span AS (
  SELECT greatest((SELECT min(hour) FROM b), (SELECT min(hour) FROM s)) AS first,
         least((SELECT max(hour) FROM b), (SELECT max(hour) FROM s)) AS last)
SELECT coalesce(b.city_name, s.city_name) AS city_name, coalesce(b.hour, s.hour) AS window_start,
       CASE WHEN b.city_name IS NULL THEN 'speed_only' WHEN s.city_name IS NULL THEN 'batch_only'
            WHEN s.n IS NOT DISTINCT FROM b.n AND s.hi IS NOT DISTINCT FROM b.hi AND s.lo IS NOT DISTINCT FROM b.lo THEN 'same'
            ELSE 'differs' END AS status,
       s.n AS speed_count, b.n AS batch_count, s.mean AS speed_aqi, b.mean AS batch_aqi
FROM b FULL JOIN s ON b.city_name = s.city_name AND b.hour = s.hour
WHERE coalesce(b.hour, s.hour) BETWEEN (SELECT first FROM span) AND (SELECT last FROM span)"""


def provider_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the daily PM2.5 forecasts that come with the readings by what the stations measured, per city and days ahead.

    A forecast that is delivered again counts again; equal ones are counted before they are joined.
    """
    rows = _readings(spark, data_dir, "idx", measurement("pm25").alias("pm25"), F.col("forecast")["daily"].alias("daily")) \
        .where(F.col("idx").isNotNull()).withColumn("issued", utc_date("timestamp"))
    observed = (rows.where(F.col("pm25").isNotNull()).groupBy("city_name", "idx", F.col("issued").alias("day"))
                .agg(F.avg("pm25").alias("observed")))
    entries = rows.select("city_name", "idx", "issued", F.explode(F.from_json("daily", "pm25 array<string>")["pm25"]).alias("entry")) \
        .withColumn("entry", F.from_json("entry", "day string, avg variant"))
    text, value = F.col("entry.day"), F.col("entry.avg")
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.expr("try_cast(entry.day AS date)"))
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    forecasts = (entries.select("city_name", "idx", "issued", day.alias("day"),
                                F.when(is_number, F.try_variant_get(value, "$", "double")).alias("forecast"))
                 .where(F.col("day").isNotNull() & F.col("forecast").isNotNull())
                 .groupBy("city_name", "idx", "issued", "day", "forecast").agg(F.count("day").alias("n")))
    n = F.col("n")
    total = F.sum(n)
    return (forecasts.join(observed, ["city_name", "idx", "day"])
            .groupBy("city_name", F.datediff("day", "issued").alias("lead"))
            .agg(total.alias("forecasts"), (F.sum(n * F.col("forecast")) / total).alias("mean_forecast"),
                 (F.sum(n * F.col("observed")) / total).alias("mean_observed"),
                 (F.sum(n * F.abs(F.col("forecast") - F.col("observed"))) / total).alias("mae")))


PROVIDER_FORECAST_ACCURACY_SQL = """
WITH r AS (
  SELECT city_name, idx, CAST(TRY_CAST(fetch_timestamp AS TIMESTAMP) AS DATE) AS issued, iaqi['pm25'].v AS pm25,
         CASE WHEN json_valid(forecast['daily']) THEN CAST(forecast['daily'] AS JSON) END AS daily
  FROM reading_archive
  WHERE city_name IS NOT NULL AND idx IS NOT NULL AND TRY_CAST(fetch_timestamp AS TIMESTAMP) IS NOT NULL),
o AS (SELECT city_name, idx, issued AS day, avg(pm25) AS observed FROM r WHERE pm25 IS NOT NULL GROUP BY ALL),
e AS (SELECT city_name, idx, issued, unnest(CAST(daily->'pm25' AS JSON[])) AS entry FROM r WHERE json_type(daily->'pm25') = 'ARRAY'),
f AS (
  SELECT city_name, idx, issued, TRY_CAST(entry->>'day' AS DATE) AS day, CAST(entry->>'avg' AS DOUBLE) AS forecast
  FROM e WHERE json_type(entry->'avg') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT f.city_name, CAST(f.day - f.issued AS INTEGER) AS lead, count(*) AS forecasts, avg(forecast) AS mean_forecast,
       avg(observed) AS mean_observed, avg(abs(forecast - observed)) AS mae
FROM f JOIN o ON f.city_name = o.city_name AND f.idx = o.idx AND f.day = o.day GROUP BY ALL"""


def polling_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per poll cycle: stations listed, published and rejected, and the city whose list ended the cycle early.

    Lists are taken in request order up to the first unusable one. Below ``out_dir`` the job writes each
    rejected station with its error (``rejected``) and each cycle that ended early with its error (``abandoned``).
    """
    out_dir = out_dir or run_dir(spark, "polling-report")
    marked, cycles = ingest.cut_at_failure(read_table(spark, data_dir, "station_lists"))
    cities = marked.groupBy("cycle_started").agg(F.count("order").alias("cities"))
    stations = ingest.list_stations(marked).select("cycle_started", "city_name", "uid").distinct()
    latest = (read_table(spark, data_dir, "station_details").groupBy("cycle_started", "uid")
              .agg(F.max_by(F.struct("http_status", "body"), F.struct("requested_at", "request_id")).alias("detail"))
              .select("cycle_started", "uid", "detail.*")
              .withColumn("error", F.coalesce(ingest.detail_rejection(ingest.body_variant()), F.lit("none")))
              .select("cycle_started", "uid", "error"))
    judged = stored(stations.join(latest, ["cycle_started", "uid"], "left").withColumn(
        "error", F.coalesce("error", F.lit("no_detail"))), "judged")
    judged.where("error <> 'none'").write.parquet(os.path.join(out_dir, "rejected"))
    cycles.where(F.col("failed").isNotNull()).select("cycle_started", "failed.city_name", "failed.error").write.parquet(
        os.path.join(out_dir, "abandoned"))
    counts = judged.groupBy("cycle_started").agg(F.count("uid").alias("listed"), F.count_if(F.col("error") == "none").alias("published"))
    joined = cycles.join(cities, "cycle_started", "left").join(counts, "cycle_started", "left").fillna(0, ["cities", "listed", "published"])
    return joined.select("cycle_started", "cities", "listed", "published", (F.col("listed") - F.col("published")).alias("rejected"),
                         F.col("failed.city_name").alias("failed_city"))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, when its AQI shifted most clearly against the city's other stations, and from what to what.

    The shift follows the hour at which the running sum of the station's deviations, each less their mean, is
    farthest from 0. Of hours within a millionth of the farthest the first counts. A station has at most one row per
    hour here, so its hours fit in one task whatever the number of readings.
    """
    rows = _readings(spark, data_dir, "idx", "aqi").where(F.col("idx").isNotNull() & F.col("aqi").isNotNull())
    hourly = rows.groupBy("city_name", "idx", hour_start("timestamp").alias("hour")).agg(F.avg("aqi").alias("own"))
    same_hour = Window.partitionBy("city_name", "hour")
    compared = (hourly.withColumn("stations", F.count("own").over(same_hour)).withColumn("total", F.sum("own").over(same_hour))
                .where("stations > 1")
                .withColumn("deviation", F.col("own") - (F.col("total") - F.col("own")) / (F.col("stations") - 1)))
    station = Window.partitionBy("city_name", "idx")
    in_time = station.orderBy("hour")
    summed = (compared.withColumn("hours", F.count("hour").over(station)).withColumn("all", F.sum("deviation").over(station))
              .withColumn("t", F.row_number().over(in_time)).withColumn("first", F.sum("deviation").over(in_time))
              .withColumn("shifted_at", F.lead("hour").over(in_time)).where("t < hours")
              .withColumn("strength", F.abs(F.col("first") - F.col("t") * F.col("all") / F.col("hours"))))
    clearest = summed.withColumn("most", F.max("strength").over(station)).where("strength >= most - 0.000001")
    shift = F.struct("hours", "shifted_at", (F.col("first") / F.col("t")).alias("before"),
                     ((F.col("all") - F.col("first")) / (F.col("hours") - F.col("t"))).alias("after"), "strength")
    return clearest.groupBy("city_name", "idx").agg(F.min_by(shift, "t").alias("shift")).select("city_name", "idx", "shift.*")


SENSOR_DRIFT_SQL = """
WITH h AS (
  SELECT city_name, idx, date_trunc('hour', TRY_CAST(fetch_timestamp AS TIMESTAMP)) AS hour, avg(aqi) AS own
  FROM reading_archive
  WHERE city_name IS NOT NULL AND idx IS NOT NULL AND aqi IS NOT NULL AND TRY_CAST(fetch_timestamp AS TIMESTAMP) IS NOT NULL
  GROUP BY ALL),
d AS (
  SELECT a.city_name, a.idx, a.hour, a.own - avg(b.own) AS d
  FROM h a JOIN h b ON a.city_name = b.city_name AND a.hour = b.hour AND a.idx <> b.idx GROUP BY a.city_name, a.idx, a.hour, a.own),
m AS (
  SELECT *, count(*) OVER s AS n, avg(d) OVER s AS mean, row_number() OVER (s ORDER BY hour) AS t
  FROM d WINDOW s AS (PARTITION BY city_name, idx)),
c AS (SELECT *, abs(sum(d - mean) OVER (PARTITION BY city_name, idx ORDER BY hour)) AS strength FROM m),
b AS (
  SELECT city_name, idx, min(t) AS t FROM (
    SELECT *, max(strength) OVER (PARTITION BY city_name, idx) AS most FROM c WHERE t < n)
  WHERE strength >= most - 0.000001 GROUP BY ALL)
SELECT c.city_name, c.idx, any_value(n) AS hours, min(hour) FILTER (WHERE c.t > b.t) AS shifted_at,
       avg(d) FILTER (WHERE c.t <= b.t) AS before, avg(d) FILTER (WHERE c.t > b.t) AS after,
       any_value(strength) FILTER (WHERE c.t = b.t) AS strength
FROM c JOIN b ON b.city_name = c.city_name AND b.idx = c.idx GROUP BY c.city_name, c.idx"""


def aqi_map(spark: SparkSession, data_dir: str, cells: int = 10) -> DataFrame:
    """Each day's AQI in ``cells`` times ``cells`` parts of every city's polling area, estimated from its stations.

    A part takes the mean of the stations' daily values weighted by the inverse square of their distance, which is the
    great-circle distance and at least 100 m. Stations outside the area count too.
    """
    rows = _readings(spark, data_dir, "idx", "aqi", geo_at(0).alias("lat"), geo_at(1).alias("lon")).where(F.col("idx").isNotNull())
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    stations = rows.groupBy("city_name", "idx", utc_date("timestamp").alias("day")).agg(
        F.avg("aqi").alias("value"), F.avg(F.when(placed, F.col("lat"))).alias("at_lat"), F.avg(F.when(placed, F.col("lon"))).alias("at_lon")
    ).dropna(subset=["value", "at_lat"])

    def centre(low: str, high: str, cell: str):
        return F.col(low) + (F.col(cell) - 0.5) * (F.col(high) - F.col(low)) / cells

    steps = F.sequence(F.lit(1), F.lit(cells))
    grid = (ingest.region_boxes(read_table(spark, data_dir, "regions")).select("*", F.explode(steps).alias("cell_row"))
            .select("*", F.explode(steps).alias("cell_column"))
            .select("city_name", "cell_row", "cell_column", centre("lat_lo", "lat_hi", "cell_row").alias("lat"),
                    centre("lon_lo", "lon_hi", "cell_column").alias("lon")))
    half = [F.sin(F.radians(F.col(f"at_{c}") - F.col(c)) / 2) for c in ("lat", "lon")]
    chord = half[0] * half[0] + F.cos(F.radians("lat")) * F.cos(F.radians("at_lat")) * half[1] * half[1]
    distance = F.greatest(12742 * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))), F.lit(0.1))
    weighted = stations.join(grid, "city_name").withColumn("weight", 1 / (distance * distance))
    return weighted.groupBy("city_name", "day", "cell_row", "cell_column").agg(
        F.first("lat").alias("lat"), F.first("lon").alias("lon"), (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("aqi"))


AQI_MAP_SQL = """
WITH r AS (
  SELECT city_name, idx, CAST(TRY_CAST(fetch_timestamp AS TIMESTAMP) AS DATE) AS day, aqi, city.geo[1] AS lat, city.geo[2] AS lon
  FROM reading_archive
  WHERE city_name IS NOT NULL AND idx IS NOT NULL AND TRY_CAST(fetch_timestamp AS TIMESTAMP) IS NOT NULL),
s AS (
  SELECT city_name, idx, day, avg(aqi) AS value, avg(lat) FILTER (WHERE lon IS NOT NULL) AS lat, avg(lon) FILTER (WHERE lat IS NOT NULL) AS lon
  FROM r GROUP BY ALL),
b AS (SELECT city_name, CAST(string_split(bounds, ',') AS DOUBLE[]) AS b FROM regions),
g AS (
  SELECT city_name, i AS cell_row, j AS cell_column,
         least(b[1], b[3]) + (i - 0.5) * abs(b[1] - b[3]) / 10 AS lat, least(b[2], b[4]) + (j - 0.5) * abs(b[2] - b[4]) / 10 AS lon
  FROM b, range(1, 11) x(i), range(1, 11) y(j)),
w AS (
  SELECT g.*, s.day, s.value, greatest(0.1, 12742 * asin(sqrt(least(1, pow(sin(radians(s.lat - g.lat) / 2), 2)
         + cos(radians(g.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - g.lon) / 2), 2))))) AS d
  FROM g JOIN s ON s.city_name = g.city_name WHERE s.value IS NOT NULL AND s.lat IS NOT NULL)
SELECT city_name, day, CAST(cell_row AS INTEGER) AS cell_row, CAST(cell_column AS INTEGER) AS cell_column,
       any_value(lat) AS lat, any_value(lon) AS lon, sum(value / (d * d)) / sum(1 / (d * d)) AS aqi
FROM w GROUP BY city_name, day, cell_row, cell_column"""
