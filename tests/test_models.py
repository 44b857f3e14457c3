"""Property tests of the model operators, on small frames built here:
recursive prediction against a step-by-step brute force, scaling against
NumPy, the network's column-expression forward pass against NumPy and its
held-out accuracy, model persistence, importances and loss curves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators.models import (
    averaged, fit_pipeline, gbt, holdout_curve, importances, init_weights, network_outputs, number_blocks, predict, recursive_steps,
    scaling_stats, standardize, train_network, weights_from_table, weights_table,
)
from panelcast.sources.persist import load_model, read_meta, save_model

LAG_FEATURES = [f"lag_{k}" for k in range(1, 7)] + ["series_code", "year", "month"]


def _lag_rows(spark, n_series=4, months=30, seed=0):
    """Monthly series with a trend and a season, as lag-matrix rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        y = [10 + s * 5 + 3 * np.sin(m / 2) + rng.normal() for m in range(months)]
        for t in range(6, months):
            period = dt.date(2020 + t // 12, t % 12 + 1, 1)
            rows.append(tuple([float(y[t - k]) for k in range(1, 7)]) + (s, period.year, period.month, float(y[t])))
    cols = LAG_FEATURES + ["label"]
    return spark.createDataFrame(rows, cols)


@pytest.fixture(scope="module")
def small_model(spark):
    train = _lag_rows(spark)
    return fit_pipeline(train, LAG_FEATURES, gbt(trees=8, depth=3)), train


def test_recursive_steps_match_brute_force(spark, small_model):
    model, _ = small_model
    history = [[1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [6.0, 5.0, 4.0, 3.0, 2.0, 1.0]]
    windows = spark.createDataFrame(
        [("a", dt.date(2024, 11, 1), 0, history[0], True),
         ("b", dt.date(2024, 12, 1), 1, history[1], True),
         # Made up for the test: an origin without a full history window.
         ("c", dt.date(2024, 12, 1), 2, [None, None, 1.0, 2.0, 3.0, 4.0], False)],
        "series string, origin date, series_code int, history array<double>, complete boolean")
    got = {(r["series"], r["horizon"]): r for r in
           recursive_steps(model, windows, 6, 4, ["series"]).collect()}
    assert len(got) == 12

    for name, origin, code, hist in [("a", dt.date(2024, 11, 1), 0, history[0]),
                                     ("b", dt.date(2024, 12, 1), 1, history[1])]:
        lags = [hist[6 - k] for k in range(1, 7)]
        for h in range(1, 5):
            target = (origin.replace(day=1) + dt.timedelta(days=32 * h)).replace(day=1)
            row = spark.createDataFrame([tuple(lags) + (code, target.year, target.month)], LAG_FEATURES)
            expected = predict(model, row, "p").first()["p"]
            r = got[(name, h)]
            assert r["target_period"] == target
            assert r["prediction"] == pytest.approx(expected, abs=1e-9)
            lags = [expected] + lags[:-1]
    assert all(got[("c", h)]["prediction"] is None for h in range(1, 5))


def test_scaling_stats_match_numpy(spark):
    vals = [(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (9.0, 5.0)]
    df = spark.createDataFrame(vals, "x double, k double")
    stats = {r["column_name"]: (r["mean"], r["scale"]) for r in scaling_stats(df, ["x", "k"]).collect()}
    x = np.array([v[0] for v in vals])
    assert stats["x"] == pytest.approx((x.mean(), x.std(ddof=0)))
    # A constant column scales by 1, not by its zero deviation.
    assert stats["k"] == pytest.approx((5.0, 1.0))
    z = standardize(df, stats, ["x"]).select("z_x").toPandas()["z_x"].to_numpy()
    assert z * stats["x"][1] + stats["x"][0] == pytest.approx(x)


def test_network_expressions_match_numpy_forward_pass(spark):
    w = init_weights(3, 5, 2, seed=7)
    x = np.array([[0.5, -1.0, 2.0], [0.0, 0.0, 0.0], [-3.0, 1.5, 0.25]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    outs = network_outputs(w, [F.col("a"), F.col("b"), F.col("c")])
    got = np.array([list(r) for r in df.select(*[o.alias(f"o{i}") for i, o in enumerate(outs)]).collect()])
    expected = np.maximum(x @ w["w1"] + w["b1"], 0.0) @ w["w2"] + w["b2"]
    assert got == pytest.approx(expected, abs=1e-9)


def test_network_weights_round_trip_through_table(spark):
    w = init_weights(6, 4, 4, seed=1)
    back = weights_from_table(weights_table(spark, w))
    for k in w:
        assert back[k].shape == w[k].shape
        assert back[k] == pytest.approx(w[k])


def test_network_learns_held_out_targets(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 3))
    y = np.stack([x[:, 0] + 0.5 * x[:, 1], np.abs(x[:, 2]) - x[:, 0]], axis=1)
    rows = [tuple(map(float, a)) + tuple(map(float, b)) + (i,) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x0 double, x1 double, x2 double, y0 double, y1 double, i long")
    train, held = df.where(F.col("i") % 5 != 0), df.where(F.col("i") % 5 == 0)
    w = train_network(train, ["x0", "x1", "x2"], ["y0", "y1"], hidden=16, epochs=30, batch=32, seed=11, lr=5e-3)
    outs = network_outputs(w, [F.col("x0"), F.col("x1"), F.col("x2")])
    scored = held.select(*[((o - F.col(f"y{k}")) ** 2).alias(f"e{k}") for k, o in enumerate(outs)],
                         "y0", "y1").toPandas()
    for k in range(2):
        mse = scored[f"e{k}"].mean()
        assert mse < 0.25 * scored[f"y{k}"].var(ddof=0), (k, mse)


def test_network_training_is_deterministic(spark):
    rng = np.random.default_rng(5)
    rows = [tuple(map(float, r)) for r in rng.normal(size=(300, 3))]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    w1 = train_network(df, ["a", "b"], ["y"], hidden=4, epochs=3, batch=16, seed=2)
    w2 = train_network(df.repartition(7), ["a", "b"], ["y"], hidden=4, epochs=3, batch=16, seed=2)
    for k in w1:
        assert w1[k] == pytest.approx(w2[k])


def test_network_steps_are_those_of_adam(spark):
    """One part and one epoch, beside each array's own Adam steps in numpy."""
    values = np.random.default_rng(8).normal(size=(150, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in values], "a double, b double, y double")
    got = train_network(df, ["a", "b"], ["y"], hidden=4, epochs=1, batch=40, seed=2, shards=1)
    hashed = df.withColumn("_h", F.xxhash64("a", "b", "y", F.lit(2))).orderBy("_h").toPandas()[["a", "b", "y"]].to_numpy()
    rows, w = hashed[np.random.default_rng([2, 0, 0, 0]).permutation(150)], init_weights(2, 4, 1, 2)
    m, v = ({k: 0 * a for k, a in w.items()} for _ in range(2))
    for t, start in enumerate(range(0, 150, 40), start=1):
        x, y = rows[start : start + 40, :2], rows[start : start + 40, 2:]
        h = x @ w["w1"] + w["b1"]
        out = 2 * (np.maximum(h, 0) @ w["w2"] + w["b2"] - y) / len(x)
        back = (out @ w["w2"].T) * (h > 0)
        for k, g in {"w1": x.T @ back, "b1": back.sum(0), "w2": np.maximum(h, 0).T @ out, "b2": out.sum(0)}.items():
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            w[k] = w[k] - 1e-3 * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-7)
    assert all(got[k] == pytest.approx(w[k], rel=1e-9) for k in w)


def test_network_keeps_its_rows_as_blocks(spark):
    """Each epoch reads the rows again: as columns they would be converted every time."""
    frames = [pd.DataFrame({"_shard": [3] * n, "a": np.arange(n), "b": np.arange(n) / 2}) for n in (5, 0, 2)]
    blocks = pd.concat(number_blocks(["a", "b"], "_shard")(iter(frames)))
    assert blocks["shard"].tolist() == [3, 3]
    assert [np.frombuffer(x).reshape(-1, 2).tolist() for x in blocks["numbers"]] == [[[k, k / 2] for k in range(n)] for n in (5, 2)]


def test_weights_are_averaged_by_rows_in_a_tree(spark):
    rng = np.random.default_rng(6)
    parts = [(k, int(rng.integers(1, 99)), rng.normal(size=5).tolist()) for k in range(11) if k != 4]  # a part without rows
    df = spark.createDataFrame(parts, "shard long, n long, w array<double>")
    want = np.average([w for _, _, w in parts], axis=0, weights=[n for _, n, _ in parts])
    for fan in (2, 3, 32):
        assert averaged(df, 11, fan) == pytest.approx(want, rel=1e-12)


def test_network_beats_the_last_value_on_seasonal_series(spark):
    """Twenty made-up series with a yearly season; the last year is held out."""
    rng = np.random.default_rng(9)
    rows = []
    for s in range(20):
        y = np.sin(np.arange(180) * np.pi / 6 + s) + rng.normal(0, 0.1, 180)
        rows += [(t, *map(float, y[t - 5 : t + 2])) for t in range(5, 179)]
    lags = [f"lag_{k}" for k in range(5, -1, -1)]
    df = spark.createDataFrame(rows, ["t", *lags, "next"])
    weights = train_network(df.where("t < 167"), lags, ["next"], hidden=12, epochs=12, batch=16, seed=4, lr=1e-2, shards=6, fan=2)
    error = df.where("t >= 167").select((network_outputs(weights, [F.col(c) for c in lags])[0] - F.col("next")).alias("e"),
                                        (F.col("lag_0") - F.col("next")).alias("last"))
    network, last = error.select(F.avg(F.abs("e")), F.avg(F.abs("last"))).first()
    assert network < 0.6 * last


def test_network_without_rows_keeps_its_first_weights(spark):
    empty = spark.createDataFrame([], "a double, y double")
    w, first = train_network(empty, ["a"], ["y"], hidden=3, epochs=2, batch=4, seed=1), init_weights(1, 3, 1, 1)
    assert all((w[k] == first[k]).all() for k in w)


def test_saved_forecaster_reloads_and_predicts_identically(spark, small_model):
    model, train = small_model
    home = os.path.join(tempfile.mkdtemp(prefix="panelcast-model-", dir="/tmp"), "m")
    codes = train.select("series_code").distinct()
    save_model(spark, model, home, {"kind": "recursive", "features": LAG_FEATURES, "lags": 6}, {"series_codes": codes})
    assert read_meta(spark, home)["features"] == LAG_FEATURES
    reloaded, meta = load_model(spark, home)
    assert meta["lags"] == 6
    a = predict(model, train, "p").select("p").collect()
    b = predict(reloaded, train, "p").select("p").collect()
    assert a == b
    assert spark.read.parquet(f"{home}/series_codes").count() == codes.count()


def test_importances_are_a_distribution(spark, small_model):
    model, _ = small_model
    imp = importances(spark, model, LAG_FEATURES).toPandas()
    assert list(imp["feature"]) == LAG_FEATURES
    assert (imp["importance"] >= 0).all()
    assert imp["importance"].sum() == pytest.approx(1.0)


def test_holdout_curve_has_one_loss_per_round(spark, small_model):
    model, train = small_model
    curve = holdout_curve(model, train, "label")
    assert len(curve) == 8
    assert curve[-1] < curve[0]
    empty = holdout_curve(model, train.where(F.lit(False)), "label")
    assert empty == [None] * 8
