"""The six-step AQI forecaster: samples, fitting, selection, storage, scoring.

One model serves all cities: 24 hours of 11 scaled features in, the next
6 scaled AQI values out. Each horizon step is a separate MLlib regressor
over the 264 flattened inputs (a direct multi-step forecast). Everything
runs as Spark jobs; only the fitted coefficients, the sums that ridge fits are solved
from, and the 22 scaling numbers live on the driver.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.forecast import ridge
from airlake.forecast.scaling import MinMaxStats, scale
from airlake.operators import series
from airlake.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Learner:
    """One learner setting: a label, the MLlib family and its parameters."""

    label: str
    kind: str = "ridge"
    params: dict = field(default_factory=dict)

    def estimator(self, label_col: str):
        if self.kind == "ridge":
            return LinearRegression(featuresCol="features", labelCol=label_col,
                                    predictionCol="prediction", solver="normal",
                                    elasticNetParam=0.0, **self.params)
        if self.kind == "gbt":
            return GBTRegressor(featuresCol="features", labelCol=label_col,
                                predictionCol="prediction", seed=7, **self.params)
        raise ValueError(f"unknown learner kind {self.kind!r}")


DEFAULT_LEARNERS = (
    Learner("ridge(regParam=0.001)", "ridge", {"regParam": 0.001}),
    Learner("ridge(regParam=0.01)", "ridge", {"regParam": 0.01}),
    Learner("ridge(regParam=0.1)", "ridge", {"regParam": 0.1}),
)

SAMPLES_PER_PARTITION = 2_000

_MODEL_CLASSES = {"ridge": LinearRegressionModel, "gbt": GBTRegressionModel}


def label_cols(horizon: int = schemas.HORIZON_HOURS) -> list[str]:
    """Names of the per-step target columns, ``label_1`` first."""
    return [f"label_{s}" for s in range(1, horizon + 1)]


def with_features(samples: DataFrame) -> DataFrame:
    """Flatten ``x`` (24 x 11) into an MLlib vector and spread ``y`` into step labels."""
    horizon = schemas.HORIZON_HOURS
    return samples.select(
        "*", array_to_vector(F.flatten("x")).alias("features"),
        *[F.col("y").getItem(s - 1).alias(f"label_{s}") for s in range(1, horizon + 1)])


def prepare(filled: DataFrame, stats: MinMaxStats | None = None) -> tuple[DataFrame, MinMaxStats]:
    """Scaled, split training samples from a filled hourly series.

    Returns samples with ``features``, ``label_1..6`` and ``split`` plus the
    scaling statistics (fitted on all filled hours unless given).
    """
    stats = stats or MinMaxStats.fit(filled)
    samples = series.make_sequences(scale(filled, stats))
    split = series.split_ordered(samples)
    return with_features(split), stats


@dataclass
class Forecaster:
    """Fitted step models with the scaler statistics and the feature list."""

    learner: Learner
    models: list
    stats: MinMaxStats
    features: tuple = schemas.FEATURES

    def predict(self, df: DataFrame, out: str = "scaled") -> DataFrame:
        """Add ``out``: the array of scaled predictions, step 1 first."""
        cur = df
        for s, model in enumerate(self.models, start=1):
            cur = model.setPredictionCol(f"_p{s}").transform(cur)
        preds = F.array(*[F.col(f"_p{s}") for s in range(1, len(self.models) + 1)])
        return cur.withColumn(out, preds).drop(*[f"_p{s}" for s in range(1, len(self.models) + 1)])

    def save(self, path: str) -> None:
        """Store models, statistics and feature list under one folder."""
        spark = SparkSession.getActiveSession()

        def save_step(item):
            step, model = item
            model.write().overwrite().save(os.path.join(path, f"step_{step}"))

        with ThreadPoolExecutor(max_workers=len(self.models) or 1) as pool:
            list(pool.map(save_step, enumerate(self.models, start=1)))
        self.stats.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(path, "scaler"))
        meta = {"learner": {"label": self.learner.label, "kind": self.learner.kind,
                            "params": self.learner.params},
                "features": list(self.features), "steps": len(self.models)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(os.path.join(path, "meta"))

    @staticmethod
    def load(path: str) -> "Forecaster":
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        learner = Learner(meta["learner"]["label"], meta["learner"]["kind"], meta["learner"]["params"])
        cls = _MODEL_CLASSES[learner.kind]
        with ThreadPoolExecutor(max_workers=meta["steps"]) as pool:
            models = list(pool.map(lambda s: cls.load(os.path.join(path, f"step_{s}")),
                                   range(1, meta["steps"] + 1)))
        stats = MinMaxStats.from_frame(spark.read.parquet(os.path.join(path, "scaler")))
        order = {f: i for i, f in enumerate(stats.features)}
        stats = MinMaxStats(tuple(meta["features"]),
                            tuple(stats.minimum[order[f]] for f in meta["features"]),
                            tuple(stats.maximum[order[f]] for f in meta["features"]))
        return Forecaster(learner, models, stats, tuple(meta["features"]))


def fit(train: DataFrame, learner: Learner, horizon: int = schemas.HORIZON_HOURS,
        parallelism: int = schemas.HORIZON_HOURS) -> list:
    """One fitted model per horizon step.

    The step models are independent, so up to ``parallelism`` fits are
    submitted at once from driver threads (as MLlib's tuning does); each
    fit is itself a distributed job over the persisted samples.
    """
    steps = range(1, horizon + 1)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda s: learner.estimator(f"label_{s}").fit(train), steps))


def step_errors(models: list, val: DataFrame) -> DataFrame:
    """Validation mean squared error per step, in scaled units (one small aggregate)."""
    scored = Forecaster(Learner("eval"), models, None).predict(val)
    errs = [F.avg(F.pow(F.col("scaled").getItem(s - 1) - F.col(f"label_{s}"), 2)).alias(f"mse_{s}")
            for s in range(1, len(models) + 1)]
    return scored.agg(F.count(F.lit(1)).alias("n"), *errs)


def fit_many(train: DataFrame, val: DataFrame, learners, horizon: int = schemas.HORIZON_HOURS,
             parallelism: int = 12) -> list[tuple[list, list]]:
    """Fit every (learner, step) pair; per learner, in order, the step models and their validation errors.

    All plain ridge settings share one pass over the samples (:mod:`airlake.forecast.ridge`). The others are MLlib
    fits, independent jobs over the same persisted samples, submitted together from a pool of driver threads.
    """
    labels = label_cols(horizon)
    shared = [i for i, learner in enumerate(learners) if learner.kind == "ridge" and set(learner.params) <= {"regParam"}]
    found: dict[int, tuple[list, list]] = {}
    if shared:
        sums, held = ridge.products(train, labels), ridge.products(val, labels)
        for i in shared:
            fitted = ridge.solve(sums, learners[i].params.get("regParam", 0.0))
            found[i] = [ridge.as_model(train.sparkSession, *step) for step in zip(*fitted)], ridge.errors(held, *fitted)
    pairs = [(i, label) for i in range(len(learners)) if i not in found for label in labels]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(lambda p: learners[p[0]].estimator(p[1]).fit(train), pairs))
    for k in range(0, len(pairs), horizon):
        models = fitted[k:k + horizon]
        found[pairs[k][0]] = models, list(step_errors(models, val).first())[1:]
    return [found[i] for i in range(len(learners))]


@dataclass
class Selection:
    """Outcome of fitting several learners and keeping the best."""

    forecaster: Forecaster
    per_learner: list       # (label, mean validation MSE), in the order given
    per_step: list          # (step, mse) of the chosen learner
    n_train: int
    n_val: int
    chosen: int             # position of the chosen learner


def select(filled: DataFrame, learners=DEFAULT_LEARNERS) -> Selection:
    """Fit every learner on the training samples, keep the lowest validation MSE.

    Ties go to the learner listed first. The samples are persisted once and
    reused by all fits and evaluations.
    """
    if not learners:
        raise ValueError("give at least one learner")
    # The filled series feeds the statistics and the samples; checkpointing
    # it to the shared folder computes it once and cuts its lineage.
    ensure_checkpoint_dir(filled.sparkSession)
    filled = filled.checkpoint(eager=True)
    samples, stats = prepare(filled)
    # Each sample carries 264 inputs; about 2,000 per partition keep every task's share of them small.
    partitions = max(1, -(-filled.count() // SAMPLES_PER_PARTITION))
    samples = (samples.select("features", *label_cols(), "split")
               .repartition(partitions).persist())
    try:
        train = samples.where(F.col("split") == "train")
        val = samples.where(F.col("split") == "validation")
        counts = {r["split"]: r["n"] for r in samples.groupBy("split").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        n_train, n_val = counts.get("train", 0), counts.get("validation", 0)
        if n_train == 0:
            raise series.NoEligibleCityError("no training samples: every city is too short")
        results = []
        for learner, (models, step_mse) in zip(learners, fit_many(train, val, learners)):
            valid = [m for m in step_mse if m is not None]
            mean = sum(valid) / len(valid) if valid else None
            results.append((learner, models, mean, list(enumerate(step_mse, start=1))))
        best = min(range(len(results)), key=lambda i: (
            results[i][2] is None, results[i][2] if results[i][2] is not None else 0.0, i))
        learner, models, _, per_step = results[best]
        return Selection(Forecaster(learner, models, stats), [(r[0].label, r[2]) for r in results],
                         per_step, n_train, n_val, best)
    finally:
        samples.unpersist()


def scaled_windows(hourly: DataFrame, stats: MinMaxStats, features=schemas.FEATURES, window: int = schemas.WINDOW_HOURS) -> DataFrame:
    """Per city with enough hours, ``x``: its last ``window`` hours of features, filled within the window and scaled."""
    last = series.recent_window(hourly, window)
    scaled = scale(series.fill_gaps(last.select("city_name", "hour", *features), features), stats)
    packed = scaled.groupBy("city_name").agg(F.sort_array(F.collect_list(F.struct(
        "hour", F.array(*[F.col(f) for f in features]).alias("v")))).alias("_w"))
    return packed.select("city_name", F.transform("_w", lambda e: e.getField("v")).alias("x")).where(F.size("x") == window)


def score_windows(hourly: DataFrame, forecaster: Forecaster,
                  window: int = schemas.WINDOW_HOURS) -> DataFrame:
    """Forecast each eligible city from its last ``window`` hours.

    The window is filled within itself (forward, backward, then 0), scaled
    with the stored statistics, scored and unscaled. Returns ``city`` and
    ``values`` (the predicted AQI per step, in AQI units).
    """
    x = scaled_windows(hourly, forecaster.stats, forecaster.features, window)
    scored = forecaster.predict(x.select(
        "city_name", array_to_vector(F.flatten("x")).alias("features")))
    target = schemas.TARGET
    values = F.transform("scaled", lambda v: forecaster.stats.unscale_col(v, target))
    return scored.select(F.col("city_name").alias("city"), values.alias("values"))
