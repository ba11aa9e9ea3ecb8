"""Start the monthly run from the command line: `python -m haulcast DATA_DIR OUTPUT_DIR`."""

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from haulcast.operators.features import Formula
from haulcast.plans.monthly_run import STARTS, copy_to_csv, run
from haulcast.settings import MODELS, Settings


def main() -> int:
    parser = argparse.ArgumentParser(
        prog="haulcast", description=__doc__, argument_default=argparse.SUPPRESS
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the raw tables, or the nine raw files"
    )
    parser.add_argument(
        "output_dir", help="the folder for the result tables and models"
    )
    parser.add_argument(
        "--start-from",
        choices=STARTS,
        default="tables",
        help="what to read from the data folder",
    )
    parser.add_argument("--max-lag", type=int, help="the months of memory")
    parser.add_argument(
        "--holdout-months",
        type=int,
        help="the last label months, on which models are tested",
    )
    parser.add_argument(
        "--min-train-rows",
        type=int,
        help="the fewest training rows that a response needs",
    )
    parser.add_argument(
        "--min-holdout-rows",
        type=int,
        help="the fewest holdout rows that a response needs",
    )
    parser.add_argument(
        "--min-coverage",
        type=float,
        help="the share of predictors that a row must have",
    )
    parser.add_argument(
        "--seed", type=int, help="the seed of the forests and the shuffles"
    )
    for threshold in (
        "min-baseline-improvement",
        "min-r2",
        "max-mape",
        "max-metric-cv",
        "max-vif",
    ):
        parser.add_argument(
            f"--{threshold}", type=float, help="a limit that a valid model must keep"
        )
    parser.add_argument(
        "--override-audit", action="store_true", help="go on despite audit errors"
    )
    parser.add_argument(
        "--use-group-map",
        action="store_true",
        help="take groups from the map, not the paths",
    )
    parser.add_argument(
        "--use-own-groups",
        action="store_true",
        help="take groups from the sources' own columns",
    )
    parser.add_argument(
        "--formula",
        nargs=4,
        action="append",
        default=[],
        metavar=("NAME", "SOURCE", "FIELD,...", "SQL"),
        help="add the monthly sum of an expression over numeric fields as a feature",
    )
    parser.add_argument(
        "--use-feature-specs",
        action="store_true",
        help="add the configured derived features",
    )
    parser.add_argument(
        "--export-models",
        nargs="*",
        choices=[*MODELS, "recommended"],
        help="the models to save",
    )
    parser.add_argument(
        "--csv",
        action="store_true",
        default=False,
        help="also copy the report tables to CSV",
    )
    options = vars(parser.parse_args())
    data_dir = options.pop("data_dir")
    output_dir = options.pop("output_dir")
    export_csv = options.pop("csv")
    start_from = options.pop("start_from")
    formulas = [
        Formula(name, source, fields.split(","), sql)
        for name, source, fields, sql in options.pop("formula")
    ]
    settings = Settings(**options)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("haulcast").getOrCreate()
    status, reason, results = run(
        spark, data_dir, output_dir, settings, start_from, formulas
    )
    if export_csv and status != "failed":
        copy_to_csv(spark, results, f"{output_dir}/csv/{results.version or status}")
    print(status, reason)
    return 0 if status == "completed" else 1


if __name__ == "__main__":
    sys.exit(main())
