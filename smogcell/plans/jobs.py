"""Named queries that run jobs: ingest shaping, landing, ETL, catalog and model.

Each function takes ``(spark, folder)`` where ``folder`` holds the landed feed
tables; jobs that write put their outputs under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcell.operators import cleanse, ingest, model as M, reports
from smogcell.plans import layers
from smogcell.plans.etl import EtlResult, landed_feeds, run_etl
from smogcell.plans.training import run_training, score_traffic, split_features
from smogcell.schemas import AIR_ENVELOPE
from smogcell.session import cut_lineage, ensure_utc, fresh_folder, job_folder, table_path
from smogcell.sources import landing
from smogcell.sources.catalog import register_table
from smogcell.sources.layers import new_version, publish
from smogcell.sources.tables import read_feed

# The single capture instant used to stamp one traffic sampling run.
STAMP_CAPTURED_AT = datetime(2026, 4, 1, 8, 5, 0, 123456, tzinfo=timezone.utc)

# Days of the newest gold that the model for new traffic does not see.
HOLD_BACK_DAYS = 7


def _feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, folder, name)


# ---------------------------------------------------------------- ingest shaping


def derive_run_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each air run's fetch window, seven days up to its run stamp."""
    return ingest.run_windows(_feed(spark, folder, "air_records"))


# Raised, naming the feed, when a run's manifest or traffic segments are empty.
EmptyFeedError = ingest.EmptyInputError


def require_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of manifest rows and traffic segments; fails when either is 0."""
    feeds = {"locations": _feed(spark, folder, "air_locations"),
             "segments": cleanse.unnest_records(_feed(spark, folder, "traffic_runs"), "segments")}
    counts = {name: ingest.require_rows(rows, name) for name, rows in feeds.items()}
    return spark.createDataFrame([(name, n, True) for name, n in counts.items()], "feed string, rows bigint, ok boolean")


def enrich_readings_with_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Air records with city and sensor name from their run's manifest."""
    enriched = ingest.enrich_locations(_feed(spark, folder, "air_records"), _feed(spark, folder, "air_locations"))
    return enriched.select(
        "run_ts", "location_id", "location_name", "city", "parameter", "value", "unit",
        F.col("date.utc").alias("date_utc"), F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
    )


def extract_city_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's sensors with their latest name and position."""
    return ingest.latest_locations(_feed(spark, folder, "air_locations"))


def flatten_measurement_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per result of each fetch's counted pages."""
    return ingest.flatten_pages(_feed(spark, folder, "measurement_pages"))


def select_lookback_window(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 records whose reading time lies in the seven days up to their run."""
    return ingest.select_lookback(_feed(spark, folder, "air_records"))


def sample_grid_points(spark: SparkSession, folder: str) -> DataFrame:
    """The grid of sample points of every city box, with cell keys."""
    return ingest.sample_grid(_feed(spark, folder, "city_boxes"))


def extract_flow_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The flow segment of every successful flow API response."""
    return ingest.extract_segments(_feed(spark, folder, "flow_responses"))


def stamp_flow_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Flow segments stamped with one run capture time, its UTC hour and the cell key."""
    seg = ingest.extract_segments(_feed(spark, folder, "flow_responses"))
    stamped = ingest.stamp_segments(seg, F.lit(STAMP_CAPTURED_AT))
    return stamped.select(
        "sample_lat", "sample_lon", "currentSpeed", "freeFlowSpeed", "captured_at", "hour", "station_id"
    )


def land_sensor_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Land each run's sensor manifest as documents per city and run; return the sensors of all landed documents."""
    manifests = _feed(spark, folder, "air_locations")
    ingest.require_rows(manifests, "locations")
    fields = ("location_id", "name", "coordinates", "timezone_offset", "is_mobile")
    docs = landing.land_runs(manifests, job_folder(spark, "landing-manifests", folder), "locations", ("run_ts", "city"),
                             record_fields=fields)
    return cleanse.unnest_records(docs, "locations", keep=("run_ts", "city")).select(
        "run_ts", "city", "location_id", "name", F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"), "timezone_offset", "is_mobile",
    )


def _landing_of(spark: SparkSession, folder: str, feed: str) -> str:
    """The landing folder to which every run of a fetched feed is added."""
    return job_folder(spark, f"landing-{feed}", folder)


def land_air_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Land air records from fetched pages and manifests as run-stamped documents; return all landed records."""
    manifests = _feed(spark, folder, "air_locations")
    ingest.require_rows(manifests, "locations")
    records = ingest.land_air(_feed(spark, folder, "measurement_pages"), manifests).select(
        "run_ts", "city", "location_id", "location_name", "parameter", "value", "unit",
        F.struct(F.col("date_utc").alias("utc"), F.col("date_local").alias("local")).alias("date"),
        F.struct("latitude", "longitude").alias("coordinates"),
    )
    docs = landing.land_runs(records, _landing_of(spark, folder, "air"), "measurements", ("run_ts", "city"))
    return cleanse.unnest_records(docs, "measurements", keep=("run_ts",)).select(
        "run_ts", "city", "location_id", "location_name", "parameter", "value", "unit",
        F.col("date.utc").alias("date_utc"), F.col("date.local").alias("date_local"),
        F.col("coordinates.latitude").alias("latitude"), F.col("coordinates.longitude").alias("longitude"),
    )


def land_traffic_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Land kept flow responses as run-stamped traffic documents; return all landed segments."""
    segments = ingest.land_traffic(_feed(spark, folder, "flow_responses"))
    ingest.require_rows(segments, "segments")
    docs = landing.land_runs(landing.stamp_traffic_runs(segments), _landing_of(spark, folder, "traffic"), "segments")
    landed = cleanse.unnest_records(docs, "segments")
    return landed.withColumn("captured_at", F.col("captured_at").cast("timestamp")).select(*segments.columns)


def _landed_air_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of all air records, landed in a new folder and read with the declared record types."""
    out = fresh_folder(spark, "landing-records")
    landing.write_landing(_feed(spark, folder, "air_records"), out, "measurements", ("run_ts", "city"))
    return landing.read_landing(spark, out, AIR_ENVELOPE)


def write_landing_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Land air records as run-stamped documents and count the records read back per run and city."""
    return landing.landed_counts(_landed_air_documents(spark, folder), "measurements", ("run_ts", "city"))


def read_landing_json(spark: SparkSession, folder: str) -> DataFrame:
    """Land air records as JSON documents, then read every document back with the declared schema."""
    return cleanse.unnest_records(_landed_air_documents(spark, folder), "measurements")


# ----------------------------------------------------------------- ETL, catalog


def _etl(spark: SparkSession, folder: str):
    ensure_utc(spark)
    with new_version(spark, job_folder(spark, "etl", folder)) as out:
        return run_etl(spark, layers.air_records(spark, folder), layers.traffic_runs(spark, folder), out)


def etl_air_traffic_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ETL over every landed record; return the written gold."""
    return _etl(spark, folder).gold(spark)


def register_gold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ETL, register gold as ``air_quality_db.aqi_traffic_hourly`` and read it through SQL."""
    return _registered(spark, _etl(spark, folder))


def _registered(spark: SparkSession, result: EtlResult) -> DataFrame:
    warehouse = f"{job_folder(spark, 'warehouse', 'catalog')}/air_quality_db.db"
    return register_table(spark, result.gold_path, database_location=warehouse)


def run_api_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run: land fetched air and traffic bodies, clean what all runs landed, register and return gold."""
    land_sensor_manifests(spark, folder)
    land_air_measurements(spark, folder)
    land_traffic_flow(spark, folder)
    air, traffic = landed_feeds(spark, _landing_of(spark, folder, "air"), _landing_of(spark, folder, "traffic"))
    with new_version(spark, job_folder(spark, "api-to-gold", folder)) as out:
        result = run_etl(spark, air, traffic, out)
    return _registered(spark, result)


def report_written_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Write gold once, then all its reports from the stored table, as one table of named values."""
    gold = publish(_gold(spark, folder), f"{job_folder(spark, 'gold', folder)}/gold")
    return publish(reports.named_values(gold), f"{job_folder(spark, 'reports', folder)}/gold_reports")


# ------------------------------------------------------------------------ model


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return layers.gold(spark, folder)


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of gold with their split, checkpointed to the shared folder.

    Fitting runs several aggregations over the same rows; the checkpoint computes
    gold once and cuts the lineage back to the landed feeds.
    """
    return cut_lineage(M.assign_split(M.engineer_features(_gold(spark, folder))))


def _train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = _model_rows(spark, folder)
    return rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model feature rows and label from gold."""
    return M.engineer_features(_gold(spark, folder))


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded hash split of each feature row."""
    return M.assign_split(M.engineer_features(_gold(spark, folder))).select("station_id", "date_key", "hour", "is_test")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training mean and population deviation of each feature."""
    train, _ = _train_test(spark, folder)
    means, deviations, _ = M.fit_scaler(train)
    return M.scaler_frame(spark, M.FEATURES, means, M.scales_of(deviations))


def _fitted(spark: SparkSession, folder: str) -> M.LinearModel:
    train, _ = _train_test(spark, folder)
    return M.fit_linear_model(train)


def fit_aqi_model(spark: SparkSession, folder: str) -> DataFrame:
    """OLS parameters of AQI on the scaled traffic features."""
    return _fitted(spark, folder).to_frame(spark)


def _scored_test(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _train_test(spark, folder)
    return M.score(test, M.fit_linear_model(train))


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out MAE, RMSE and R^2."""
    return M.regression_metrics(_scored_test(spark, folder))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out actual and predicted AQI with the shared plot range."""
    return M.actual_vs_predicted(_scored_test(spark, folder))


def model_residuals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out residuals per UTC hour."""
    return M.residuals_by_hour(_scored_test(spark, folder))


def rank_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Model coefficients ranked by magnitude."""
    return M.rank_coefficients(_fitted(spark, folder).to_frame(spark))


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted parameters and return the table read back."""
    path = table_path(fresh_folder(spark, "model"), "model_parameters")
    M.save_model(_fitted(spark, folder), spark, path)
    return M.load_model(spark, path)


def train_aqi_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate, save, reload and score a sample; return the reloaded parameters."""
    gold = cut_lineage(_gold(spark, folder))
    with new_version(spark, job_folder(spark, "training", folder)) as out:
        result = run_training(spark, gold, out)
    return M.load_model(spark, result.params_path)


def score_gold_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score every gold row with the model trained on the same gold; write and return the predictions."""
    gold = cut_lineage(_gold(spark, folder))
    train, _ = split_features(gold)
    model = M.fit_linear_model(train)
    feats = M.feature_columns(F.col("avg_speed_kmph"), F.col("avg_congestion_index"), F.col("is_rush_hour"),
                              F.col("hour"))
    scored = gold.select("station_id", "date_key", "hour", "avg_aqi", model.prediction(feats).alias("predicted_aqi"))
    return publish(scored, f"{job_folder(spark, 'scoring', folder)}/gold_predictions")


def score_new_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the newest week's air from its traffic, with a saved model that only older gold has trained."""
    gold = cut_lineage(_gold(spark, folder))
    cutoff = F.lit(gold.agg(F.date_sub(F.max("date_key"), HOLD_BACK_DAYS)).first()[0]).cast("date")
    with new_version(spark, job_folder(spark, "training-older", folder)) as out:
        trained = run_training(spark, gold.filter(F.col("date_key") <= cutoff), out)
    recent = layers.silver_traffic(spark, folder).filter(F.col("date_key") > cutoff)
    predicted = score_traffic(recent, M.LinearModel.from_frame(M.load_model(spark, trained.params_path)))
    actual = gold.select("station_id", "date_key", "hour", F.col("avg_aqi").alias("actual_aqi"))
    return publish(predicted.join(actual, ["station_id", "date_key", "hour"], "left"),
                   f"{job_folder(spark, 'scoring', folder)}/new_traffic_predictions")


def model_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The AQI model fitted per city (a cell belongs to its main city), with hold-out error per city."""
    gold = _gold(spark, folder)
    cities = reports.cell_cities(layers.silver_air(spark, folder))
    rows = cut_lineage(M.assign_split(M.engineer_features(gold)).join(cities, "station_id"))
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    params = cut_lineage(M.fit_by_group(train, "city"))
    scored = M.score_by_group(test, params, "city")
    err = F.col(M.LABEL) - F.col("prediction")
    metrics = scored.groupBy("city").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_ss_res"),
        (F.var_pop(M.LABEL) * F.count(F.lit(1))).alias("_ss_tot"),
    ).select("city", "test_rows", "mae", "rmse",
             F.when(F.col("_ss_tot") > 0, 1 - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"))
    wide = params.groupBy("city").agg(
        F.first("train_rows").alias("train_rows"),
        F.first("intercept").alias("intercept"),
        *[F.max(F.when(F.col("feature") == f, F.col("coefficient"))).alias(f"coef_{f}") for f in M.FEATURES],
    )
    return wide.join(metrics, "city", "left").select(
        "city", "train_rows", "intercept", *[f"coef_{f}" for f in M.FEATURES],
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "mae", "rmse", "r2",
    )


def score_traffic_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted hourly AQI for every silver traffic sample, also in cells without sensors."""
    model = _fitted(spark, folder)
    return score_traffic(layers.silver_traffic(spark, folder), model)
