"""Choose a model's penalty by its error in cells that it was not trained on, and forecast a cell's air a day ahead."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcell.functions import split_hash
from smogcell.functions.keys import cell_position
from smogcell.operators.model import FEATURES, LABEL, LinearModel, feature_columns, scales_of
from smogcell.schemas import GOLD_KEYS

FOLDS = 5
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)

FORECAST_FEATURES = ("avg_aqi", "day_mean_aqi", "hour_sin", "hour_cos", "avg_congestion_index", "has_traffic")
AHEAD_HOURS = 24


@dataclass(frozen=True)
class Moments:
    """Row count, means and mean products of deviations of the features and, last, the label."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        rows = self.rows + other.rows
        apart = other.means - self.means
        means = self.means + apart * other.rows / rows
        products = (self.rows * self.products + other.rows * other.products) / rows + np.outer(apart, apart) * self.rows * other.rows / rows**2
        return Moments(rows, means, products)

    def fit(self, penalty: float, features: Sequence[str]) -> LinearModel:
        """Least squares on features scaled over these rows, with a penalty on the squared coefficients.

        As scaled features have mean 0, the intercept is the mean label and no penalty reaches it.
        """
        deviations = np.sqrt(np.maximum(np.diag(self.products)[:-1], 0))
        deviations[deviations <= 1e-9 * np.maximum(1, np.abs(self.means[:-1]))] = 0  # constant but for rounding
        scales, active = np.array(scales_of(deviations)), np.flatnonzero(deviations)
        coefficients = np.zeros(len(scales))
        if len(active):
            system = self.products[np.ix_(active, active)] / np.outer(scales[active], scales[active])
            coefficients[active] = np.linalg.solve(system + penalty * np.eye(len(active)), self.products[active, -1] / scales[active])
        return LinearModel(tuple(features), *(tuple(map(float, x)) for x in (self.means[:-1], scales, coefficients)), float(self.means[-1]))

    def squared_error(self, model: LinearModel) -> float:
        """Sum of the model's squared errors over these rows, without looking at them again."""
        slope = np.append(-np.array(model.coefficients) / np.array(model.scales), 1.0)
        mean = slope @ self.means - (model.intercept + slope[:-1] @ np.array(model.means))
        return self.rows * max(0.0, float(slope @ self.products @ slope) + float(mean) ** 2)


def fold_moments(rows: DataFrame, folds: int = FOLDS, features: Sequence[str] = FEATURES, label: str = LABEL) -> list[Moments]:
    """The moments of each fold that has rows, from one aggregation. A cell's rows all fall into one fold."""
    columns = [*features, label]
    pairs = [(a, b) for a in range(len(columns)) for b in range(a, len(columns))]
    summed = rows.groupBy((split_hash(F.col("station_id")) % folds).alias("fold")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.covar_pop(columns[a], columns[b]).alias(f"p{a}_{b}") for a, b in pairs])
    found = []
    for row in sorted(summed.collect(), key=lambda r: r["fold"]):  # one row per fold
        products = np.zeros((len(columns), len(columns)))
        for a, b in pairs:
            products[a, b] = products[b, a] = row[f"p{a}_{b}"]
        found.append(Moments(row["n"], np.array([row[f"m{i}"] for i in range(len(columns))]), products))
    return found


def cross_validate(folds: Sequence[Moments], penalties: Sequence[float] = PENALTIES, features: Sequence[str] = FEATURES) -> tuple[dict[float, tuple[float, LinearModel]], float]:
    """Per penalty the error over all rows, each predicted by a fit on the other folds, and the fit on all rows; and the best penalty.

    Of equally good penalties the largest is chosen.
    """
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in two folds at least")
    total = sum(folds[1:], folds[0])
    others = [sum(rest[1:], rest[0]) for i in range(len(folds)) for rest in [[*folds[:i], *folds[i + 1 :]]]]
    found = {p: (math.sqrt(sum(own.squared_error(rest.fit(p, features)) for own, rest in zip(folds, others, strict=True)) / total.rows), total.fit(p, features))
             for p in penalties}
    return found, min(found, key=lambda p: (found[p][0], -p))


def forecast_rows(air_hours: DataFrame, traffic_hours: DataFrame) -> DataFrame:
    """Per cell-hour with air: what is known then, and as ``label`` the cell's AQI a day later, null if none came.

    Keys without two coordinates mix unrelated places and are left out. A cell has one row per
    hour, so its window is bounded by the calendar.
    """
    ordered = Window.partitionBy("station_id").orderBy("_at")
    rows = air_hours.where(cell_position(F.col("station_id"))[0].isNotNull()).select(
        *GOLD_KEYS, "avg_aqi", (F.unix_date("date_key").cast("long") * 24 + F.col("hour")).alias("_at"))
    rows = rows.withColumns({"day_mean_aqi": F.avg("avg_aqi").over(ordered.rangeBetween(1 - AHEAD_HOURS, 0)),
                             LABEL: F.max("avg_aqi").over(ordered.rangeBetween(AHEAD_HOURS, AHEAD_HOURS))})
    driven = traffic_hours.select(*GOLD_KEYS, "avg_congestion_index", F.lit(1.0).alias("has_traffic"))
    of_day = feature_columns(F.lit(0), F.lit(0), F.lit(False), F.col("hour"))
    return rows.join(driven, list(GOLD_KEYS), "left").select(
        *GOLD_KEYS, "avg_aqi", "day_mean_aqi", of_day["hour_sin"].alias("hour_sin"), of_day["hour_cos"].alias("hour_cos"),
        F.coalesce("avg_congestion_index", F.lit(0.0)).alias("avg_congestion_index"), F.coalesce("has_traffic", F.lit(0.0)).alias("has_traffic"), LABEL)
