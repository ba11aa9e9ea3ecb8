"""Test that the code paths for large inputs return the same results and distribute skewed keys across tasks."""

from datetime import date
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions import skew, statistics
from haulcast.operators import (
    equivalent_sql,
    features,
    hierarchy,
    models,
    predictors,
    training,
)
from haulcast.settings import SOURCES
from tests.brute_force import assert_frames_equal


@pytest.fixture
def options(spark):
    """Yield a setter for Spark config options, which are unset after the test."""
    overridden_keys = []

    def set_conf(name, value):
        overridden_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


def test_hot_key_is_range_partitioned_with_exact_results(spark, options):
    options("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(0)
    keys = np.where(rng.random(4001) < 0.8, 0, rng.integers(1, 300, 4001))
    pdf = pd.DataFrame({"key": keys, "value": rng.integers(-900, 900, 4001) / 4})
    pdf.loc[(pdf.index % 50 == 0) | (pdf.key == 7), "value"] = np.nan
    counts = (
        spark.createDataFrame(pdf)
        .replace(float("nan"), None)
        .groupBy("key", "value")
        .count()
    )

    expected_df = (
        pdf.groupby("key")
        .value.agg(["size", *statistics.STATISTICS])
        .add_prefix("value_")
    )
    expected_df = expected_df.rename(columns={"value_size": "n_rows"}).reset_index()
    assert_frames_equal(
        statistics.summarize_value_counts(counts, ["key"]), expected_df, ["key"], 1e-12
    )

    non_null_pdf = pdf.dropna()
    by_key = non_null_pdf.groupby("key").value
    expected_ranks = non_null_pdf.assign(
        rank=by_key.rank() - (by_key.transform("size") + 1) / 2
    ).drop_duplicates()
    ranked_df = statistics.running_weights(
        counts.dropna().withColumnRenamed("count", "weight"), ["key"]
    )
    assert_frames_equal(
        ranked_df.select("key", "value", statistics.centered_rank().alias("rank")),
        expected_ranks,
        ["key", "value"],
        0,
    )
    assert (
        ranked_df.where(F.col("key") == 0)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_small_and_large_field_aggregations_match_sql(
    spark, sql, fleet_dir, monkeypatch
):
    monkeypatch.setattr(features, "MAX_VALUES_PER_TASK", 20)
    expected_table = sql(fleet_dir, equivalent_sql.MONTHLY_NUMERIC)
    assert_frames_equal(
        features.monthly_numeric(spark, fleet_dir),
        expected_table,
        ["source", "field", "group_id", "month"],
        1e-9,
    )


def test_factorization_preserves_gram_matrix_across_multiple_reductions(
    spark, monkeypatch
):
    monkeypatch.setattr(statistics, "MATRIX_CELLS", 1)
    x = np.random.default_rng(0).normal(size=(600, 4))
    x[:, 3] = 0

    def iter_design_matrices(batch):
        for start in range(0, len(batch), 3):
            yield 0, batch.to_numpy()[start : start + 3]
        yield 1, 2 * batch.to_numpy()

    df = spark.createDataFrame(x).repartition(19).checkpoint()
    factors = (
        statistics.factorize_designs(df, iter_design_matrices, 600, 4)
        .toArrow()
        .to_pandas()
    )
    for problem, scale in enumerate([1, 4]):
        factor = np.stack(factors.row[factors.problem == problem])
        assert len(factor) <= 16
        assert factor.T @ factor == pytest.approx(scale * x.T @ x)


def test_carried_columns_preserve_cross_products_without_adding_factor_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(statistics, "MATRIX_CELLS", 1)
    x = np.random.default_rng(0).normal(size=(100, 30))
    df = spark.createDataFrame(x).repartition(5).checkpoint()
    factors = statistics.factorize_designs(
        df, lambda batch: [(0, batch.to_numpy())], 100, 3, n_carried=27
    )
    factor = np.stack(factors.toArrow().to_pandas().row)
    assert len(factor) <= 6 and factor[:, :3].T @ factor == pytest.approx(
        x[:, :3].T @ x
    )


def test_group_map_above_broadcast_limit_matches_broadcast_join(
    spark, fleet_dir, tmp_path, options, monkeypatch
):
    tables = {
        source: spark.read.parquet(f"{fleet_dir}/{source}.parquet")
        for source in SOURCES[:2]
    }
    mapping = hierarchy.get_valid_mappings(
        spark.read.parquet(f"{fleet_dir}/group_map.parquet")
    )
    lookups = hierarchy.look_up_keys(tables, mapping).checkpoint()

    def count_assignments():
        mapped_tables = hierarchy.assign_groups_by_map(tables, lookups, str(tmp_path))
        assignment_dfs = [
            df.select("tplnr", "group_id", "month") for df in mapped_tables.values()
        ]
        return (
            reduce(DataFrame.unionByName, assignment_dfs)
            .groupBy("tplnr", "group_id", "month")
            .count()
            .toArrow()
        )

    broadcast_counts = count_assignments()
    monkeypatch.setattr(hierarchy, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(hierarchy, "HOT_PATHS", 25)
    assert_frames_equal(count_assignments(), broadcast_counts, ["tplnr", "month"])


def test_compact_features_prune_unused_columns(spark, fleet_dir, capsys):
    tables = {
        source: spark.read.parquet(f"{fleet_dir}/{source}.parquet")
        for source in SOURCES
    }
    features.aggregate_drivers(tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<tplnr:string,calmonth:string,imaindi37:string>" in plan
    assert plan.count(") Exchange") == 1 and "Python" not in plan


def test_skew_join_distributes_hot_key_without_aqe(spark, options, monkeypatch):
    options("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 200)
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id") % 500)
    skewed_df = spark.range(30_000).withColumn("key", key)
    lookup_df = spark.range(-1, 400).select(
        F.col("id").alias("key"), F.explode(F.lit(["a", "b"])).alias("tag")
    )

    joined_df = skew.skew_join(
        skewed_df, lookup_df, ["key"], ["id"], 30_000
    ).withColumn("task", F.spark_partition_id())
    joined_pdf = joined_df.toPandas()
    assert_frames_equal(
        joined_df.drop("task"),
        skewed_df.join(lookup_df, "key").toPandas(),
        ["id", "tag"],
    )
    assert joined_pdf.query("key == -1").task.value_counts(normalize=True).max() < 0.35


def test_large_group_map_stages_only_candidate_feature_columns(
    spark, sql, fleet_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(hierarchy, "MAX_BROADCAST_BYTES", 0)
    actual_df = features.mapped_feature_run(spark, fleet_dir, str(tmp_path))
    assert_frames_equal(
        actual_df,
        sql(fleet_dir, equivalent_sql.MAPPED_FEATURES),
        ["group_id", "month", "feature"],
        1e-9,
    )
    staged_columns = spark.read.parquet(f"{tmp_path}/located/backlog_orders").columns
    assert "imaindi37" in staged_columns and not {"aufnr", "loaded_at"} & set(
        staged_columns
    )
