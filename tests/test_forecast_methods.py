"""Shared ridge fits against MLlib, a stored network against a step-by-step computation, and the weekly replay."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pytest

from airlake import schemas
from airlake.forecast import backtest, model, network, ridge, scaling
from airlake.operators import series
from airlake.plans import forecast as jobs
from airlake.plans import series as series_jobs
from tests.conftest import SMALL
from tests.test_forecast import _sine_series


def test_shared_fits_equal_mllib(spark):
    samples, _ = model.prepare(series_jobs.filled_series(spark, SMALL))
    samples = samples.select("features", *model.label_cols(), "split").repartition(4).persist()
    train, val = (samples.where(samples.split == part) for part in ("train", "validation"))
    learner = model.Learner("some", "ridge", {"regParam": 0.01})
    (models, errors), = model.fit_many(train, val, [learner])
    expected = model.fit(train, learner)
    assert errors == pytest.approx(list(model.step_errors(expected, val).first())[1:], rel=1e-6, abs=1e-9)
    for got, one in zip(models, expected, strict=True):
        assert np.allclose(got.coefficients.toArray(), one.coefficients.toArray(), atol=1e-6)
        assert got.intercept == pytest.approx(one.intercept, abs=1e-6)


def test_constant_inputs_and_targets():
    inputs, target = np.array([[1.0, 5.0], [2.0, 5.0], [3.0, 5.0]]), np.full((3, 1), 7.0)
    rows = np.hstack([inputs, target, np.ones((3, 1))])
    found = ridge.Products(3, rows.T @ rows / 3, 1)
    coefficients, intercepts = ridge.solve(found, 0.1)
    assert coefficients.tolist() == [[0.0, 0.0]] and intercepts == pytest.approx([7.0])
    assert ridge.errors(found, coefficients, intercepts) == pytest.approx([0.0], abs=1e-9)


def test_equal_labels_choose_one_setting(spark):
    twice = [model.Learner("same", "ridge", {"regParam": p}) for p in (0.01, 0.01, 1.0)]
    assert model.select(_sine_series(spark, ("a",), 80), twice).chosen == 0


def _step_by_step(weights, hours):
    """The network's outputs for one window, number by number."""
    def layer(inputs, kernel, recurrent, bias):
        units, out = len(recurrent), []
        state, cell = [0.0] * units, [0.0] * units
        for x in inputs:
            z = [bias[j] + sum(v * kernel[i][j] for i, v in enumerate(x)) + sum(v * recurrent[i][j] for i, v in enumerate(state)) for j in range(4 * units)]
            gate = lambda part, u: 1 / (1 + math.exp(-z[part * units + u]))
            cell = [gate(1, u) * cell[u] + gate(0, u) * math.tanh(z[2 * units + u]) for u in range(units)]
            state = [gate(3, u) * math.tanh(cell[u]) for u in range(units)]
            out.append(state)
        return out

    last = layer(layer(hours, *weights[:3]), *weights[3:6])[-1]
    return [weights[7][j] + sum(v * weights[6][i][j] for i, v in enumerate(last)) for j in range(len(weights[7]))]


def test_stored_network_scores_every_city(spark, tmp_path):
    draw, path = np.random.default_rng(1), str(tmp_path / "weights")
    weights = [draw.normal(0, 0.4, shape) for shape in network.shapes(5, 3)]
    network.save_weights(spark, weights, path)
    hourly = series_jobs.hourly_series(spark, SMALL).persist()
    stats = scaling.MinMaxStats.fit(series_jobs.filled_series(spark, SMALL))
    windows = {r.city_name: r.x for r in model.scaled_windows(hourly, stats).collect()}
    got = collections.defaultdict(dict)
    for r in jobs.network_forecast(spark, SMALL, path).collect():
        got[r.city_name][r.step] = r.aqi
    assert set(got) == {r.city_name for r in series.eligible_keys(hourly, 24).collect()}
    for city, steps in got.items():
        expected = [v * stats.span("aqi") + stats.low("aqi") for v in _step_by_step([w.tolist() for w in weights], windows[city])]
        assert [steps[i] for i in range(1, 7)] == pytest.approx(expected)
    hourly.unpersist()


def test_unfit_networks_are_refused(spark, tmp_path):
    weights = [np.zeros(shape) for shape in network.shapes(4, 2)]
    with pytest.raises(ValueError, match="11 features"):
        network.save_weights(spark, [np.zeros((10, 16)), *weights[1:]], str(tmp_path / "a"))
    rows = [(name, list(w.shape), w.ravel().tolist()) for name, w in zip(network.ARRAYS, weights)]
    spark.createDataFrame(rows[:-1], network._STORED).write.parquet(str(tmp_path / "b"))
    with pytest.raises(ValueError, match="dense/bias"):
        network.load_weights(spark, str(tmp_path / "b"))


def test_weekly_replay_counts_and_errors(spark):
    # Made-up hours: one city with a gap in its AQI, one too short to forecast from, over three weeks.
    start, hours = dt.datetime(2026, 3, 5, 7), 400
    aqi = {("a", i): None if i % 13 == 5 or i == 0 else 50.0 + 20 * math.sin(i / 5) for i in range(hours)} | {("b", i): 10.0 for i in range(20)}
    rows = [(city, start + dt.timedelta(hours=i), v, *[1.0] * 10) for (city, i), v in aqi.items()]
    table = spark.createDataFrame(rows, "city_name string, hour timestamp, " + ", ".join(f"{f} double" for f in schemas.FEATURES))
    got = {(r.week, r.step): r for r in backtest.backtest(table, 1e-6).collect()}
    filled, monday = [], lambda t: (t - dt.timedelta(days=t.weekday())).date()
    for i in range(hours):
        filled.append(aqi["a", i] if aqi["a", i] is not None else filled[-1] if filled else 0.0)
    expected = collections.defaultdict(list)
    for h in range(23, hours):
        for step in range(1, 7):
            if aqi.get(("a", h + step)) is not None:
                expected[monday(start + dt.timedelta(hours=h)), step].append(abs(filled[h] - aqi["a", h + step]))
    trained = {week: sum(start + dt.timedelta(hours=h + 6) < dt.datetime.combine(week, dt.time()) for h in range(23, hours - 6)) for week, _ in expected}
    expected = {k: v for k, v in expected.items() if trained[k[0]]}
    assert got.keys() == expected.keys() and len({week for week, _ in got}) == 2
    for (week, step), errors in expected.items():
        r = got[week, step]
        assert (r.n_train, r.n_test, r.persistence_mae) == (trained[week], len(errors), pytest.approx(sum(errors) / len(errors)))
        assert r.mae < r.persistence_mae
