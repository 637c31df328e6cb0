"""Command line: run warehouse steps for one execution date.

    python -m starload setup   --dictionary dictionary.csv
    python -m starload load    --dictionary dictionary.csv --files data/ --date 20241029
    python -m starload rollback --dictionary dictionary.csv --date 20241029
    python -m starload rebuild --dictionary dictionary.csv

``--dictionary`` is a dictionary CSV (``Field Name, Data Type, Definition,
Notes``) or a Parquet table with ``field_name`` and ``data_type``; ``--files``
is the folder of daily ``Fire_Incidents_<yyyyMMdd>.csv`` files. The layers
are the session catalog's databases ``landing`` and ``business`` unless
``--landing-db`` / ``--business-db`` name others; ``--location`` places their
databases in a given (shared) folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from starload.plans.warehouse import Warehouse
from starload.sources.dictionary import dictionary_from_csv, read_dictionary
from starload.sources.extract import read_daily_csv


def _dictionary(spark: SparkSession, path: str):
    df = dictionary_from_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    return read_dictionary(df)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starload")
    parser.add_argument("command", choices=["setup", "load", "rollback", "rebuild"])
    parser.add_argument("--dictionary", required=True)
    parser.add_argument("--files")
    parser.add_argument("--date")
    parser.add_argument("--landing-db", default="landing")
    parser.add_argument("--business-db", default="business")
    parser.add_argument("--location", help="folder that holds the layers' databases (the catalog default when absent)")
    parser.add_argument("--lenient-points", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starload-{args.command}").getOrCreate()
    wh = Warehouse(
        spark,
        _dictionary(spark, args.dictionary),
        location=args.location,
        databases={"landing": args.landing_db, "business": args.business_db},
    )
    if args.command == "setup":
        wh.setup()
    elif args.command == "load":
        if not (args.files and args.date):
            parser.error("load needs --files and --date")
        wh.attach()
        wh.daily_load(read_daily_csv(spark, args.files, args.date, wh.dictionary), args.date, lenient_points=args.lenient_points)
        wh.table_sizes().show(truncate=False)
    elif args.command == "rollback":
        if not args.date:
            parser.error("rollback needs --date")
        wh.attach().rollback(dt.datetime.strptime(args.date, "%Y%m%d").date())
    else:
        wh.attach().rebuild_business()


if __name__ == "__main__":
    main()
