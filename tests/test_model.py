"""The AQI model against NumPy least squares, constant features, metrics and persistence."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcell.operators import model as M


def _rows(n=400, seed=7, constant_rush=False):
    # Made-up hourly traffic rows for the test.
    rng = random.Random(seed)
    out = []
    for i in range(n):
        speed = rng.uniform(5, 90)
        cong = rng.uniform(0, 0.9)
        rush = False if constant_rush else rng.random() < 0.3
        hour = rng.randrange(24)
        out.append((f"c{i % 13}", i, speed, cong, rush, hour))
    return out


def _features(spark, rows, noise=0.0, seed=3):
    rng = random.Random(seed)
    df = spark.createDataFrame(rows, "station_id string, i int, s double, c double, r boolean, hour int")
    feats = M.feature_columns(F.col("s"), F.col("c"), F.col("r"), F.col("hour"))
    out = df.select("station_id", "i", "hour", *[v.alias(k) for k, v in feats.items()])
    # Planted linear target: label = 10 + 0.5 s + 40 c + 7 rush + 3 sin + 0 cos (+ noise)
    pdf = out.toPandas()
    pdf["label"] = (10 + 0.5 * pdf.avg_speed_kmph + 40 * pdf.avg_congestion_index + 7 * pdf.is_rush_hour
                    + 3 * pdf.hour_sin + np.array([rng.gauss(0, noise) for _ in range(len(pdf))]))
    return spark.createDataFrame(pdf), pdf


def test_recovers_planted_coefficients(spark):
    df, pdf = _features(spark, _rows())
    model = M.fit_linear_model(df)
    x = pdf[list(M.FEATURES)].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    design = np.column_stack([np.ones(len(z)), z])
    expected, *_ = np.linalg.lstsq(design, pdf["label"].to_numpy(), rcond=None)
    assert np.allclose([model.intercept, *model.coefficients], expected, atol=1e-6)
    assert np.allclose(model.means, x.mean(axis=0)) and np.allclose(model.scales, x.std(axis=0))


def test_noisy_fit_matches_numpy(spark):
    df, pdf = _features(spark, _rows(seed=11), noise=5.0)
    model = M.fit_linear_model(df)
    x = pdf[list(M.FEATURES)].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    expected, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(z)), z]), pdf["label"].to_numpy(), rcond=None)
    assert np.allclose([model.intercept, *model.coefficients], expected, atol=1e-6)


def test_constant_feature_gets_zero_coefficient(spark):
    df, _ = _features(spark, _rows(constant_rush=True))
    model = M.fit_linear_model(df)
    pos = M.FEATURES.index("is_rush_hour")
    assert model.coefficients[pos] == 0.0 and model.scales[pos] == 1.0


def test_empty_training_set_is_an_error(spark):
    df, _ = _features(spark, _rows(n=5))
    with pytest.raises(M.EmptyTrainingSetError):
        M.fit_linear_model(df.filter("false"))


def test_metrics_vector(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    row = M.regression_metrics(df).first()
    assert row["n"] == 3
    assert math.isclose(row["mae"], 2 / 3) and math.isclose(row["rmse"], math.sqrt(4 / 3))
    assert math.isclose(row["r2"], -1.0)


def test_metrics_of_constant_label_have_null_r2(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert M.regression_metrics(df).first()["r2"] is None


def test_scaler_vector(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    means, devs, n = M.fit_scaler(df, ["x"])
    scaled = [(v - means[0]) / M.scales_of(devs)[0] for v in (1.0, 2.0, 3.0)]
    assert n == 3 and np.allclose(scaled, [-1.2247449, 0.0, 1.2247449])


def test_save_and_load_round_trip(spark, scratch):
    df, _ = _features(spark, _rows())
    model = M.fit_linear_model(df)
    path = f"{scratch}/model_round_trip"
    M.save_model(model, spark, path)
    loaded = M.load_model(spark, path)
    assert [tuple(r) for r in loaded.collect()] == [tuple(r) for r in model.to_frame(spark).collect()]
    reloaded = M.LinearModel.from_frame(loaded)
    sample = spark.createDataFrame([(20.0, 0.65, True, 8)], "s double, c double, r boolean, h int")
    feats = M.feature_columns(F.col("s"), F.col("c"), F.col("r"), F.col("h"))
    before = sample.select(model.prediction(feats)).first()[0]
    after = sample.select(reloaded.prediction(feats)).first()[0]
    assert before == after and math.isfinite(before)


def test_split_depends_only_on_key(spark):
    rows = [("a", "2024-01-0%d" % (d % 9 + 1), h) for d in range(9) for h in range(24)]
    df = spark.createDataFrame(rows, "station_id string, d string, hour int").withColumn("date_key", F.to_date("d"))
    one = {tuple(r) for r in M.assign_split(df).select("station_id", "d", "hour", "is_test").collect()}
    two = {tuple(r) for r in M.assign_split(df.repartition(5)).select("station_id", "d", "hour", "is_test").collect()}
    assert one == two
    share = sum(1 for r in one if r[3]) / len(one)
    assert 0.05 < share < 0.4


def test_rank_coefficients_orders_by_magnitude(spark):
    model = M.LinearModel(M.FEATURES, (0.0,) * 5, (1.0,) * 5, (1.0, -3.0, 3.0, 0.5, 0.0), 1.0)
    ranked = [(r["feature"], r["rank"]) for r in M.rank_coefficients(model.to_frame(spark)).orderBy("rank").collect()]
    assert ranked == [("avg_congestion_index", 1), ("is_rush_hour", 2), ("avg_speed_kmph", 3), ("hour_sin", 4),
                      ("hour_cos", 5)]


def test_gold_model_matches_numpy_and_metrics(spark):
    from conftest import folder
    from smogcell.plans import jobs

    path = folder("sf0.001")
    rows = jobs.split_train_test(spark, path).join(jobs.model_features(spark, path),
                                                   ["station_id", "date_key", "hour"]).toPandas()
    train, test = rows[~rows.is_test], rows[rows.is_test]
    x = train[list(M.FEATURES)].to_numpy()
    mean, dev = x.mean(axis=0), x.std(axis=0)
    scale = np.where(dev == 0, 1.0, dev)
    z = (x - mean) / scale
    active = dev > 0
    design = np.column_stack([np.ones(len(z)), z[:, active]])
    sol, *_ = np.linalg.lstsq(design, train["label"].to_numpy(), rcond=None)
    coef = np.zeros(len(M.FEATURES))
    coef[active] = sol[1:]
    params = jobs.fit_aqi_model(spark, path).orderBy("position").toPandas()
    assert np.allclose(params["mean"], mean) and np.allclose(params["scale"], scale)
    assert np.allclose(params["coefficient"], coef, atol=1e-7) and np.allclose(params["intercept"], sol[0])

    pred = sol[0] + ((test[list(M.FEATURES)].to_numpy() - mean) / scale) @ coef
    err = test["label"].to_numpy() - pred
    metrics = jobs.model_metrics(spark, path).first()
    assert metrics["n"] == len(test)
    assert math.isclose(metrics["mae"], np.abs(err).mean(), rel_tol=1e-9)
    assert math.isclose(metrics["rmse"], math.sqrt((err ** 2).mean()), rel_tol=1e-9)
    ss_tot = ((test["label"] - test["label"].mean()) ** 2).sum()
    assert math.isclose(metrics["r2"], 1 - (err ** 2).sum() / ss_tot, rel_tol=1e-9)


def test_training_job_saves_reloads_and_scores(spark, scratch):
    from conftest import folder
    from smogcell.plans import layers
    from smogcell.plans.training import run_training

    result = run_training(spark, layers.gold(spark, folder("sf0.001")), f"{scratch}/training")
    assert result.sample_prediction == result.reloaded_prediction and math.isfinite(result.sample_prediction)
    metrics = spark.read.parquet(result.metrics_path).first()
    assert metrics["n"] > 0 and metrics["rmse"] >= metrics["mae"] >= 0
    assert len(M.load_model(spark, result.params_path).collect()) == len(M.FEATURES)


def test_training_job_fails_clearly_without_rows(spark, scratch):
    from conftest import folder
    from smogcell.plans import layers
    from smogcell.plans.training import run_training

    with pytest.raises(M.EmptyTrainingSetError, match="empty"):
        run_training(spark, layers.gold(spark, folder("sf0.001")).limit(0), f"{scratch}/training-empty")


def test_model_by_city_matches_numpy_per_city(spark):
    from conftest import folder
    from smogcell.operators import reports
    from smogcell.plans import jobs, layers

    path = folder("sf0.01")
    cities = reports.cell_cities(layers.silver_air(spark, path))
    rows = M.assign_split(M.engineer_features(layers.gold(spark, path))).join(cities, "station_id").toPandas()
    got = {r["city"]: r for r in jobs.model_by_city(spark, path).collect()}
    assert set(got) == set(rows[~rows.is_test].city)
    for city, part in rows.groupby("city"):
        train, test = part[~part.is_test], part[part.is_test]
        if train.empty:
            continue
        x = train[list(M.FEATURES)].to_numpy()
        mean, dev = x.mean(axis=0), x.std(axis=0)
        active = dev > 0
        z = (x[:, active] - mean[active]) / dev[active]
        sol, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(z)), z]), train["label"].to_numpy(), rcond=None)
        row = got[city]
        assert row["train_rows"] == len(train) and row["test_rows"] == len(test)
        assert math.isclose(row["intercept"], sol[0], rel_tol=1e-6, abs_tol=1e-6)
        if len(test):
            xt = test[list(M.FEATURES)].to_numpy()
            pred = sol[0] + ((xt[:, active] - mean[active]) / dev[active]) @ sol[1:]
            rmse = math.sqrt(((test["label"].to_numpy() - pred) ** 2).mean())
            assert math.isclose(row["rmse"], rmse, rel_tol=1e-4, abs_tol=1e-4)


def test_models_per_group_match_numpy(spark):
    """One group has a feature that never changes, which gets no weight."""
    rng = np.random.default_rng(3)
    rows = [(g, float(a), float(b if g == "x" else 2), float(3 * a - b + e + 7)) for g in "xy" for a, b, e in rng.normal(size=(40, 3))]
    found = M.fit_by_group(spark.createDataFrame(rows, "g string, a double, b double, y double"), "g", ("a", "b"), "y").collect()
    for g in "xy":
        a, b, y = np.array([r[1:] for r in rows if r[0] == g]).T
        scaled = [(v - v.mean()) / (v.std() or 1) for v in (a, b)]
        expected, *_ = np.linalg.lstsq(np.stack([np.ones(40), *scaled], axis=1), y, rcond=None)
        own = {r.feature: r for r in found if r.g == g}
        assert np.allclose([own["a"].intercept, own["a"].coefficient, own["b"].coefficient], expected) and own["a"].train_rows == 40
