"""Clean the monthly indicator sheets and label each asset-month with the next month's response values."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.cells import (
    to_ascii,
    parse_month,
    parse_measurement,
    trim_whitespace,
)
from haulcast.settings import MEASURES, RESPONSES

SHEET_COLUMNS = ("ano_mes", "equipamento", *MEASURES)

# Keywords that identify footer rows (totals and filter notes) in an exported sheet.
FOOTER_KEYWORDS = ("TOTAL", "FILTRO", "FILTER")

# Availability, utilisation and yield are percentages.
PERCENT_PREFIXES = ("df", "uf", "ro")


def filter_data_rows(
    sheet_rows: DataFrame, search_columns: Sequence[str] = SHEET_COLUMNS
) -> DataFrame:
    """Add `asset_id` and `month`, dropping footer rows and rows without a valid asset or month.

    `search_columns` lists the string or string-array columns to search for footer keywords.
    """
    is_footer = to_ascii(F.concat_ws("|", *search_columns)).rlike(
        "(?i)" + "|".join(FOOTER_KEYWORDS)
    )
    asset_id = trim_whitespace(
        F.regexp_replace(trim_whitespace("equipamento"), r"(-CARGA)?\.*\z", "")
    )
    return (
        sheet_rows.filter(~is_footer)
        .withColumns({"asset_id": asset_id, "month": parse_month("ano_mes")})
        .filter((F.col("asset_id") != "") & F.col("month").isNotNull())
    )


def get_upper_bound(measure: str) -> float:
    """Return the maximum valid value of a measure. All measures must be non-negative and finite."""
    return 100.0 if measure.startswith(PERCENT_PREFIXES) else sys.float_info.max


def cast_measures(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Cast the measure columns to numbers, setting unparsable or out-of-range values to null."""
    parsed = rows.withColumns({name: parse_measurement(name) for name in measures})
    return parsed.withColumns(
        {
            name: F.when(parsed[name].between(0, get_upper_bound(name)), parsed[name])
            for name in measures
        }
    )


def audit_measure_cells(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-blank `cell` with its `field`, parsed `reading` and `lost` (coerced to null) flag."""
    upper_bounds = F.map_from_arrays(
        F.lit(list(measures)), F.lit([get_upper_bound(name) for name in measures])
    )
    return (
        rows.unpivot(list(keys), list(measures), "field", "cell")
        .filter(trim_whitespace("cell") != "")
        .withColumn("reading", parse_measurement("cell"))
        .withColumn(
            "lost",
            ~F.col("reading").between(0, upper_bounds[F.col("field")]).eqNullSafe(True),
        )
    )


def clean_sheet_rows(
    sheet_rows: DataFrame, measures: Sequence[str] = RESPONSES
) -> DataFrame:
    """Convert raw sheet rows, batch or streaming, to typed rows with the given measures."""
    typed_rows = cast_measures(filter_data_rows(sheet_rows), measures)
    return typed_rows.select("row_id", "universe", "asset_id", "month", *measures)


def get_latest_versions(
    cleaned: DataFrame, extra_columns: Sequence[str] = (), keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by asset, month and `keys`, keeping the entire latest row so that restated nulls are preserved."""
    return (
        cleaned.groupBy(*keys, "asset_id", "month")
        .agg(
            F.max_by(
                F.struct("row_id", "universe", *RESPONSES, *extra_columns), "row_id"
            ).alias("newest"),
            F.count("*").alias("n_versions"),
        )
        .select(*keys, "asset_id", "month", "newest.*", "n_versions")
    )


def label_next_month(
    asset_months: DataFrame,
    responses: Sequence[str] = RESPONSES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one labelled row per response and asset-month where the asset has a value exactly one month later.

    The input must be unique by asset, month and `keys`, so each window partition is bounded by the number of
    months. Non-response columns are passed through.
    """
    asset_window = Window.partitionBy(*keys, "asset_id").orderBy("month")
    passthrough_columns = [
        name for name in asset_months.columns if name not in RESPONSES
    ]
    labels = [
        F.struct(
            F.lit(name).alias("response"),
            F.col(name).alias("current_value"),
            F.col(f"next.{name}").alias("label"),
        )
        for name in responses
    ]
    return (
        asset_months.withColumn(
            "next", F.lead(F.struct("month", *responses)).over(asset_window)
        )
        .filter(F.col("next.month") == F.add_months("month", 1))
        .select(
            *passthrough_columns,
            F.col("next.month").alias("label_month"),
            F.inline(F.array(*labels)),
        )
        .filter(F.col("label").isNotNull())
    )


def count_coerced_cells(sheet_rows: DataFrame) -> DataFrame:
    """Count the non-blank cells coerced to null per universe and measure, with the first three as samples.

    A column that is less than 95% numeric in a universe is treated as text and skipped, unless it is a response.
    """
    cells = audit_measure_cells(
        filter_data_rows(sheet_rows), ["row_id", "universe"], MEASURES
    )
    reading = F.col("reading")
    is_infinite = F.abs(reading) == float("inf")
    counts = cells.groupBy("universe", "field").agg(
        F.count("*").alias("n_filled"),
        F.count(reading).alias("n_parsed"),
        F.count_if("lost").alias("n_lost"),
        F.count_if(is_infinite).alias("n_infinite"),
        F.count_if(F.col("lost") & ~is_infinite).alias("n_out_of_range"),
        F.count_if(reading.isNull()).alias("n_unparsable"),
    )
    # Spark applies the three-row window limit within each partition before the shuffle.
    sample_window = Window.partitionBy("universe", "field").orderBy("row_id")
    samples = (
        cells.filter(F.col("lost"))
        .withColumn("position", F.row_number().over(sample_window))
        .filter(F.col("position") <= 3)
        .groupBy("universe", "field")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "cell")))["cell"].alias(
                "samples"
            )
        )
    )
    is_response = F.col("field").isin(*RESPONSES)
    is_mostly_numeric = 100 * F.col("n_parsed") >= 95 * F.col("n_filled")
    return (
        counts.filter((F.col("n_lost") > 0) & (is_response | is_mostly_numeric))
        .join(samples, ["universe", "field"], "left")
        .withColumn("severity", F.when(is_response, "ERROR").otherwise("WARNING"))
        .drop("n_filled", "n_parsed")
    )


def clean_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets of all universes as one typed table without footers, invalid keys or out-of-range values."""
    sheet_rows = spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    return clean_sheet_rows(sheet_rows, MEASURES)


def coercion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the indicator cells coerced to null during cleaning, so that the source sheets can be corrected."""
    sheet_rows = spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    return count_coerced_cells(sheet_rows)


def next_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels: each asset's response values one calendar month later."""
    sheet_rows = spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    labelled = label_next_month(get_latest_versions(clean_sheet_rows(sheet_rows)))
    return labelled.select(
        "response", "asset_id", "month", "label_month", "current_value", "label"
    )
