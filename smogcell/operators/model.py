"""Linear model of hourly AQI on traffic features.

Rows never leave Spark. Standardisation statistics and the normal equations are
single aggregations whose tiny results (a few numbers per feature) define the
model; scoring is a plain column expression, so it stays in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcell.functions import split_hash
from smogcell.schemas import GOLD_KEYS, MODEL_PARAMETERS

FEATURES = ("avg_speed_kmph", "avg_congestion_index", "is_rush_hour", "hour_sin", "hour_cos")
LABEL = "label"
SPLIT_SEED = 42
TEST_FRACTION = 0.2


class EmptyTrainingSetError(ValueError):
    """Raised when there is no training row to fit on."""


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def feature_columns(speed: Column, congestion: Column, rush: Column, hour: Column) -> dict[str, Column]:
    """The five model features, in order, from their source columns."""
    angle = F.lit(2 * math.pi) * hour.cast("double") / F.lit(24.0)
    return {
        "avg_speed_kmph": speed.cast("double"),
        "avg_congestion_index": congestion.cast("double"),
        "is_rush_hour": F.when(rush, 1.0).otherwise(0.0),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    }


def engineer_features(gold: DataFrame) -> DataFrame:
    """Feature rows and label of gold rows with a finite label, speed and congestion."""
    complete = gold.filter(_finite("avg_aqi") & _finite("avg_speed_kmph") & _finite("avg_congestion_index"))
    feats = feature_columns(
        F.col("avg_speed_kmph"), F.col("avg_congestion_index"), F.col("is_rush_hour"), F.col("hour")
    )
    return complete.select(
        *GOLD_KEYS, *[v.alias(k) for k, v in feats.items()], F.col("avg_aqi").cast("double").alias(LABEL)
    )


def split_key(seed: int = SPLIT_SEED) -> Column:
    """``'<seed>|station_id|yyyy-MM-dd|hour'``: the text hashed to split a row."""
    return F.concat_ws(
        "|", F.lit(str(seed)), F.col("station_id"), F.date_format("date_key", "yyyy-MM-dd"),
        F.col("hour").cast("string"),
    )


def assign_split(features: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``is_test``: the 32-bit MD5 prefix of the row key is below ``test_fraction * 2^32``.

    Depends only on the key, not on row order or partitioning.
    """
    return features.withColumn("is_test", split_hash(split_key(seed)) < F.lit(test_fraction * 2**32))


@dataclass(frozen=True)
class LinearModel:
    """Standardised OLS parameters: per feature mean, scale and coefficient, and the intercept."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def prediction(self, columns: dict[str, Column] | None = None) -> Column:
        """``intercept + sum(coef * (x - mean) / scale)``, unclamped, as a column."""
        cols = columns or {f: F.col(f) for f in self.features}
        expr = F.lit(self.intercept)
        for f, m, s, c in zip(self.features, self.means, self.scales, self.coefficients):
            expr = expr + F.lit(c) * ((cols[f] - F.lit(m)) / F.lit(s))
        return expr

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i + 1, f, float(m), float(s), float(c), float(self.intercept))
            for i, (f, m, s, c) in enumerate(zip(self.features, self.means, self.scales, self.coefficients))
        ]
        return spark.createDataFrame(rows, MODEL_PARAMETERS)

    @classmethod
    def from_frame(cls, params: DataFrame) -> LinearModel:
        """Rebuild a model from its parameter table (five rows; read on the driver)."""
        rows = sorted(params.collect(), key=lambda r: r["position"])
        return cls(
            features=tuple(r["feature"] for r in rows),
            means=tuple(r["mean"] for r in rows),
            scales=tuple(r["scale"] for r in rows),
            coefficients=tuple(r["coefficient"] for r in rows),
            intercept=rows[0]["intercept"] if rows else 0.0,
        )


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> tuple[list[float], list[float], int]:
    """Training mean and population deviation of each feature, and the training row count.

    Deviations are returned as computed (0 for a constant feature); see :func:`scales_of`.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    means = [row[f"m_{f}"] for f in features]
    deviations = [row[f"s_{f}"] for f in features]
    return means, deviations, int(row["n"])


def scales_of(deviations: Sequence[float | None]) -> list[float]:
    """Scaling divisors: the population deviation, or 1.0 where it is 0 (a constant feature)."""
    return [float(d) if d else 1.0 for d in deviations]


def scaler_frame(spark: SparkSession, features: Sequence[str], means, scales) -> DataFrame:
    rows = [(i + 1, f, m, s) for i, (f, m, s) in enumerate(zip(features, means, scales))]
    return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")


def fit_linear_model(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> LinearModel:
    """Ordinary least squares with intercept and no penalty on standardised features.

    The normal equations are summed in one distributed aggregation; only the
    (k+1) x (k+1) system reaches the driver. Constant features (deviation 0) get
    coefficient 0; for linearly dependent features the minimum-norm solution is used.
    """
    features = tuple(features)
    means, deviations, n = fit_scaler(train, features)
    if n == 0:
        raise EmptyTrainingSetError("the training set is empty: no gold rows with complete features")
    scales = scales_of(deviations)
    active = [i for i, d in enumerate(deviations) if d]
    z = {features[i]: (F.col(features[i]) - F.lit(means[i])) / F.lit(scales[i]) for i in active}
    names = ["1", *[features[i] for i in active]]
    cols = {"1": F.lit(1.0), **z}
    sums = []
    for a in range(len(names)):
        for b in range(a, len(names)):
            sums.append(F.sum(cols[names[a]] * cols[names[b]]).alias(f"xx_{a}_{b}"))
        sums.append(F.sum(cols[names[a]] * F.col(label)).alias(f"xy_{a}"))
    row = train.agg(*sums).first()
    k = len(names)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for a in range(k):
        for b in range(a, k):
            xtx[a, b] = xtx[b, a] = row[f"xx_{a}_{b}"]
        xty[a] = row[f"xy_{a}"]
    solution, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    coefficients = [0.0] * len(features)
    for pos, i in enumerate(active):
        coefficients[i] = float(solution[pos + 1])
    return LinearModel(features, tuple(means), tuple(scales), tuple(coefficients), float(solution[0]))


def score(df: DataFrame, model: LinearModel, output: str = "prediction") -> DataFrame:
    """Add the model's unclamped prediction from the feature columns of ``df``."""
    return df.withColumn(output, model.prediction())


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: n, MAE, RMSE and R^2 = 1 - SSres/SStot (null when SStot = 0 or n = 0)."""
    err = F.col(label) - F.col(prediction)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_ss_res"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_ss_tot"),
    )
    r2 = F.when(F.col("_ss_tot") > 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot"))
    return stats.select("n", "mae", "rmse", r2.alias("r2"))


def rank_coefficients(params: DataFrame) -> DataFrame:
    """Features ranked by |coefficient|, largest first; ties by feature name.

    The global window ranks only the model's five parameter rows.
    """
    ranked = params.select("feature", "coefficient", F.abs("coefficient").alias("abs_coefficient"))
    order = Window.orderBy(F.col("abs_coefficient").desc(), F.col("feature").asc())
    return ranked.withColumn("rank", F.row_number().over(order))


def actual_vs_predicted(scored_test: DataFrame) -> DataFrame:
    """Hold-out (actual, predicted) pairs with the shared plot range on every row.

    The range is a scalar subquery, so no row is gathered into one partition.
    """
    pairs = scored_test.select(*GOLD_KEYS, F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    lo = pairs.agg(F.least(F.min("actual"), F.min("predicted"))).scalar()
    hi = pairs.agg(F.greatest(F.max("actual"), F.max("predicted"))).scalar()
    return pairs.withColumns({"lo": lo, "hi": hi})


def residuals_by_hour(scored_test: DataFrame) -> DataFrame:
    """Per UTC hour: hold-out rows, mean residual and mean absolute residual."""
    residual = F.col(LABEL) - F.col("prediction")
    return scored_test.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(residual).alias("mean_residual"),
        F.avg(F.abs(residual)).alias("mean_abs_residual"),
    )


def save_model(model: LinearModel, spark: SparkSession, path: str) -> None:
    """Write the parameter table as Parquet (one small file), replacing any previous one."""
    model.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved parameter table back, in feature order."""
    return spark.read.schema(MODEL_PARAMETERS).parquet(path).orderBy("position")


def _solve_group(features: Sequence[str], group: str):
    """A grouped-map function solving one group's normal equations (one summary row in, k rows out)."""
    k = len(features)

    def solve(summary: pd.DataFrame) -> pd.DataFrame:
        row = summary.iloc[0]
        n = int(row["_n"])
        means = [row[f"_m{i}"] for i in range(k)]
        devs = [row[f"_s{i}"] for i in range(k)]
        active = [i for i in range(k) if devs[i] and devs[i] > 0]
        products = np.array([[row[f"_xx_{min(a, b)}_{max(a, b)}"] / (devs[a] * devs[b]) for b in active] for a in active])
        coefficients = [0.0] * k
        if active:
            solution, *_ = np.linalg.lstsq(products, np.array([row[f"_xy_{a}"] / devs[a] for a in active]), rcond=None)
            for i, value in zip(active, solution, strict=True):
                coefficients[i] = float(value)
        return pd.DataFrame({
            group: [row[group]] * k,
            "position": list(range(1, k + 1)),
            "feature": list(features),
            "mean": [float(m) for m in means],
            "scale": [float(d) if d and d > 0 else 1.0 for d in devs],
            "coefficient": coefficients,
            "intercept": [float(row["_label"])] * k,
            "train_rows": [n] * k,
        })

    return solve


def fit_by_group(train: DataFrame, group: str, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Ordinary least squares per value of ``group``, each on its own standardised features.

    One grouped aggregation gives each group's means, deviations and mean centred products;
    a grouped map then scales these and solves each group's small system with NumPy. As the
    scaled features have mean 0, the intercept is the mean label. No data row leaves Spark, and a group
    with many rows is reduced by partial aggregation before any shuffle. Returns
    one row per (group, feature): mean, scale, coefficient, intercept, train_rows.
    """
    features = tuple(features)
    k = len(features)
    summary = train.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(label).alias("_label"),
        *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"_s{i}") for i, f in enumerate(features)],
        *[F.covar_pop(features[a], features[b]).alias(f"_xx_{a}_{b}") for a in range(k) for b in range(a, k)],
        *[F.covar_pop(f, label).alias(f"_xy_{i}") for i, f in enumerate(features)],
    )
    schema = (
        f"{group} string, position int, feature string, mean double, scale double, coefficient double, "
        "intercept double, train_rows bigint"
    )
    return summary.groupBy(group).applyInPandas(_solve_group(features, group), schema)


def score_by_group(df: DataFrame, params: DataFrame, group: str, features: Sequence[str] = FEATURES,
                   output: str = "prediction") -> DataFrame:
    """Add each row's prediction from its group's parameters (rows of groups without a model get null)."""
    wide = params.groupBy(group).agg(
        F.first("intercept").alias("_b0"),
        *[F.max(F.when(F.col("feature") == f, F.struct("mean", "scale", "coefficient"))).alias(f"_p{i}")
          for i, f in enumerate(features)],
    )
    joined = df.join(wide, group, "left")
    expr = F.col("_b0")
    for i, f in enumerate(features):
        p = F.col(f"_p{i}")
        expr = expr + p["coefficient"] * ((F.col(f) - p["mean"]) / p["scale"])
    return joined.withColumn(output, expr).drop("_b0", *[f"_p{i}" for i in range(len(features))])
