"""The training job: gold -> features -> split -> fit -> evaluate -> save -> reload -> score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.operators import model as M
from smogcell.session import table_path
from smogcell.sources.layers import write_layer


@dataclass
class TrainingResult:
    model: M.LinearModel
    params_path: str
    metrics_path: str
    sample_prediction: float
    reloaded_prediction: float


# Sample scoring input: 20 km/h, congestion 0.65, rush hour, 08:00 UTC.
SAMPLE_INPUT = {"avg_speed_kmph": 20.0, "avg_congestion_index": 0.65, "is_rush_hour": True, "hour": 8}


def split_features(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and hold-out feature rows of gold."""
    rows = M.assign_split(M.engineer_features(gold))
    return rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))


def score_traffic(silver_traffic: DataFrame, model: M.LinearModel) -> DataFrame:
    """Predicted AQI of every silver traffic sample, also in cells without sensors."""
    feats = M.feature_columns(F.col("currentSpeed"), F.col("congestion_index"), F.col("is_rush_hour"), F.col("hour"))
    return silver_traffic.select("station_id", "date_key", "hour", model.prediction(feats).alias("predicted_aqi"))


def score_sample(spark: SparkSession, model: M.LinearModel, sample: dict = SAMPLE_INPUT) -> float:
    row = spark.createDataFrame([tuple(sample.values())], "avg_speed_kmph double, avg_congestion_index double, "
                                "is_rush_hour boolean, hour int")
    feats = M.feature_columns(F.col("avg_speed_kmph"), F.col("avg_congestion_index"), F.col("is_rush_hour"),
                              F.col("hour"))
    return float(row.select(model.prediction(feats).alias("p")).first()["p"])


def run_training(spark: SparkSession, gold: DataFrame, out_folder: str) -> TrainingResult:
    """Train, evaluate on the hold-out rows, save the parameters and metrics, reload and score.

    Raises :class:`~smogcell.operators.model.EmptyTrainingSetError` without training rows.
    """
    train, test = split_features(gold)
    model = M.fit_linear_model(train)
    params_path = table_path(out_folder, "model_parameters")
    metrics_path = table_path(out_folder, "model_metrics")
    M.save_model(model, spark, params_path)
    metrics = M.regression_metrics(M.score(test, model))
    write_layer(metrics.coalesce(1), metrics_path)
    reloaded = M.LinearModel.from_frame(M.load_model(spark, params_path))
    return TrainingResult(
        model=reloaded,
        params_path=params_path,
        metrics_path=metrics_path,
        sample_prediction=score_sample(spark, model),
        reloaded_prediction=score_sample(spark, reloaded),
    )
