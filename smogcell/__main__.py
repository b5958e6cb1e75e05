"""Command line for the batch jobs, for ``spark-submit`` or ``python -m smogcell``.

    python -m smogcell etl      FEEDS OUT [--landed] [--register]
    python -m smogcell report   GOLD OUT
    python -m smogcell train    GOLD OUT
    python -m smogcell score    PARAMETERS TRAFFIC OUT
    python -m smogcell refresh  FEEDS STATE [--init | --landed]
    python -m smogcell query    NAME FEEDS OUT

FEEDS is a folder of landed feed tables (``air_records.parquet``,
``traffic_runs.parquet``, ...); with ``--landed``, its folders ``air`` and ``traffic``
hold landed JSON documents. GOLD and TRAFFIC are written gold and silver traffic,
PARAMETERS a saved model. Outputs are Parquet under OUT or STATE.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from smogcell.operators.model import LinearModel, load_model
from smogcell.operators.reports import named_values
from smogcell.plans import analyses, jobs, layers, queries, relanded
from smogcell.plans.etl import landed_feeds, run_etl
from smogcell.plans.incremental import GoldState, initialize, merge
from smogcell.plans.training import run_training, score_traffic
from smogcell.session import ensure_utc
from smogcell.sources.catalog import register_table


def named_queries() -> dict:
    """Every named query of :mod:`smogcell.plans.queries`, :mod:`smogcell.plans.jobs` and :mod:`smogcell.plans.analyses`."""
    found = {}
    for module in (queries, jobs, analyses):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smogcell", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="clean both feeds and write silver and gold")
    etl.add_argument("feeds")
    etl.add_argument("out")
    etl.add_argument("--register", action="store_true", help="register gold as air_quality_db.aqi_traffic_hourly")
    etl.add_argument("--partition-by-date", action="store_true", help="store the layers partitioned by date_key")
    etl.add_argument("--landed", action="store_true", help="read landed JSON documents instead of feed tables")
    report = sub.add_parser("report", help="write all reports over written gold as one table")
    report.add_argument("gold")
    report.add_argument("out")
    score = sub.add_parser("score", help="predict the AQI of written silver traffic with a saved model")
    score.add_argument("parameters")
    score.add_argument("traffic")
    score.add_argument("out")
    train = sub.add_parser("train", help="train, evaluate and save the AQI model from written gold")
    train.add_argument("gold")
    train.add_argument("out")
    refresh = sub.add_parser("refresh", help="merge runs not processed before into an incremental state")
    refresh.add_argument("feeds")
    refresh.add_argument("state")
    how = refresh.add_mutually_exclusive_group()
    how.add_argument("--init", action="store_true", help="build the state in full first")
    how.add_argument("--landed", action="store_true", help="follow landed JSON documents, also of runs that were landed again")
    query = sub.add_parser("query", help="run one named query and write its rows as Parquet")
    query.add_argument("name")
    query.add_argument("feeds")
    query.add_argument("out")
    args = parser.parse_args(argv)
    available = named_queries()
    if args.command == "query" and args.name not in available:
        parser.error(f"unknown query {args.name!r}; one of: {', '.join(sorted(available))}")

    spark = SparkSession.builder.appName(f"smogcell-{args.command}").getOrCreate()
    ensure_utc(spark)
    if args.command == "etl":
        if args.landed:
            air, traffic = landed_feeds(spark, f"{args.feeds}/air", f"{args.feeds}/traffic")
        else:
            air, traffic = layers.air_records(spark, args.feeds), layers.traffic_runs(spark, args.feeds)
        result = run_etl(spark, air, traffic, args.out, partition_by_date=args.partition_by_date)
        if args.register:
            register_table(spark, result.gold_path, partitioned=result.partitioned)
        result.audit(spark).show(truncate=False)
    elif args.command == "report":
        named_values(spark.read.parquet(args.gold)).write.mode("overwrite").parquet(args.out)
    elif args.command == "score":
        model = LinearModel.from_frame(load_model(spark, args.parameters))
        score_traffic(spark.read.parquet(args.traffic), model).write.mode("overwrite").parquet(args.out)
    elif args.command == "train":
        result = run_training(spark, spark.read.parquet(args.gold), args.out)
        print(f"parameters: {result.params_path}\nmetrics: {result.metrics_path}")
    elif args.command == "refresh":
        state = GoldState(args.state)
        if args.landed:
            relanded.refresh(spark, state, f"{args.feeds}/air", f"{args.feeds}/traffic")
            return 0
        air, traffic = layers.air_records(spark, args.feeds), layers.traffic_runs(spark, args.feeds)
        if args.init:
            initialize(spark, state, air, traffic)
        else:
            merge(spark, state, air, traffic)
    else:
        available[args.name](spark, args.feeds).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
