"""Test that statistics on synthetic wide vectors are exact and computed without exploding the arrays into rows."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from haulcast.functions import statistics
from haulcast.operators import correlations, models, predictors, training
from haulcast.operators.features import Feature
from haulcast.session import create_lookup_table

MONTH = date(2025, 1, 1)
N_GROUPS, WIDTH = 60, 9
FEATURES = [
    Feature(f"x{position}", "source", f"x{position}", "mean")
    for position in range(WIDTH)
]


@pytest.fixture(scope="module")
def x():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (N_GROUPS, WIDTH)).astype(float)
    x[::3, 2:5], x[:25, 6], x[:, 7] = np.nan, np.nan, np.nan
    return x


@pytest.fixture(scope="module")
def vectors(spark, x):
    rows = [
        (str(i), MONTH, [None if np.isnan(value) else value for value in row])
        for i, row in enumerate(x)
    ]
    return (
        create_lookup_table(
            spark, rows, "group_id string, month date, values array<double>"
        )
        .repartition(3)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def targets(spark):
    rng = np.random.default_rng(2)
    rows = [
        (response, str(group), MONTH, float(rng.integers(0, 9)))
        for response, first_group in (("mttr", 0), ("df_real", 10))
        for group in rng.integers(first_group, N_GROUPS, 150)
    ]
    return create_lookup_table(
        spark, rows, "response string, group_id string, month date, target double"
    )


def reference_correlations(x, targets, method):
    result = {}
    for response, rows in targets.toPandas().groupby("response"):
        pdf = pd.DataFrame(x[rows.group_id.astype(int)]).assign(
            target=rows.target.to_numpy()
        )
        result |= {
            (response, position): r
            for position, r in pdf.corr(method).target.drop("target").dropna().items()
        }
    return result


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("by_blocks", [True, False])
def test_spearman_matches_pandas_without_posexplode(
    x, vectors, targets, monkeypatch, capsys, by_blocks
):
    monkeypatch.setattr(statistics, "MAX_VALUES_PER_TASK", 10**6 if by_blocks else 1)
    spearman_df = correlations.spearman_by_response(targets, vectors, WIDTH)
    assert "posexplode" not in get_query_plan(spearman_df, capsys)
    actual = {
        (row.response, row.position): row.spearman for row in spearman_df.collect()
    }
    assert actual == pytest.approx(
        reference_correlations(x, targets, "spearman"), abs=1e-12
    )


def test_medians_match_numpy_without_posexplode(x, vectors, monkeypatch):
    monkeypatch.setattr("haulcast.functions.matrices.BLOCK_PREDICTORS", 2)
    monkeypatch.setattr(F, "posexplode", None)
    weight = F.col("group_id").cast("long") % 3 + 1
    examples_df = vectors.withColumns(
        {"response": F.lit("mttr"), "label_month": F.col("month"), "weight": weight}
    )
    months = {"mttr": [Row(label_month=MONTH, n_examples=N_GROUPS)]}
    positions = [0, 2, 3, 6, 8]
    data = training.TrainingData(
        None, examples_df, FEATURES, {"mttr": [*positions, 7]}, months, None
    )
    [medians] = models.compute_medians(
        data, [training.TrainingWindow("mttr", models.END)]
    ).values()
    assert list(medians) == [
        *np.nanmedian(
            x[:, positions].repeat(np.arange(N_GROUPS) % 3 + 1, axis=0), axis=0
        ),
        0.0,
    ]


def test_pearson_matches_pandas_without_posexplode(x, vectors, targets, capsys):
    pearson_df = correlations.pearson_by_target(targets, "response", vectors, WIDTH)
    assert "posexplode" not in get_query_plan(pearson_df, capsys)
    actual = {(row.response, row.position): row.pearson for row in pearson_df.collect()}
    assert actual == pytest.approx(
        reference_correlations(x, targets, "pearson"), abs=1e-12
    )


def test_correlation_matrix_is_aggregated_before_shuffle(
    x, vectors, monkeypatch, capsys
):
    for name, value in {"TILE": 4, "MATRIX_CELLS": 5, "FAN_IN": 2}.items():
        monkeypatch.setattr(correlations, name, value)
    tiles_df = correlations.correlation_tiles(
        vectors.withColumn("weight", F.lit(1)), WIDTH
    )
    plan = get_query_plan(tiles_df, capsys)
    assert "Generate" not in plan and plan.rindex("Exchange") < plan.index("MapInArrow")
    expected = pd.DataFrame(x).corr().to_numpy()
    tile_offsets = []
    for left, right, cells in tiles_df.collect():
        tile_offsets.append((left, right))
        np.testing.assert_allclose(
            np.array(cells, float),
            expected[left:][:4, right:][:, :4].ravel(),
            atol=1e-12,
        )
    assert sorted(tile_offsets) == [(0, 0), (0, 4), (0, 8), (4, 4), (4, 8), (8, 8)]


def test_observations_are_counted_without_posexplode(x, vectors, targets, capsys):
    panel = predictors.Panel(None, vectors, FEATURES, MONTH)
    decisions_df = training.evaluate_predictors(panel, targets, ["mttr", "df_real"])
    assert "posexplode" not in get_query_plan(decisions_df, capsys)
    actual = {
        (row.response, row.position): row.n_observed for row in decisions_df.collect()
    }
    for response, rows in targets.toPandas().groupby("response"):
        expected = (~np.isnan(x[rows.group_id.astype(int)])).sum(axis=0)
        assert [actual[response, position] for position in range(WIDTH)] == list(
            expected
        )


def test_user_defined_predictors_are_written_to_separate_files(x, vectors, tmp_path):
    features = [*FEATURES[:4], FEATURES[4]._replace(row_transform="sum"), *FEATURES[5:]]
    predictors._unpivot_predictors(
        predictors.Panel(None, vectors, features, MONTH)
    ).write.parquet(f"{tmp_path}/base")
    parts = [pd.read_parquet(path) for path in tmp_path.glob("base/*.parquet")]
    assert all(part.predictor.eq("x4_lag_0").nunique() <= 1 for part in parts)
    actual = (
        pd.concat(parts)
        .astype({"group_id": int})
        .pivot(index="group_id", columns="predictor", values="value")
    )
    np.testing.assert_array_equal(actual.to_numpy(), x)


@pytest.mark.parametrize("max_runs", [64, 1])
def test_panel_is_pruned_by_contiguous_predictor_ranges(
    spark, x, vectors, monkeypatch, capsys, max_runs
):
    monkeypatch.setattr(predictors, "MAX_RUNS", max_runs, raising=False)
    positions = [0, 1, 2, 5, 7, 8]
    catalog_df = predictors.build_predictor_catalog(spark, FEATURES).where(
        F.col("position").isin(positions)
    )
    pruned_df = predictors.prune_panel(
        predictors.Panel(None, vectors, FEATURES, MONTH), catalog_df
    ).vectors
    assert ("lambdafunction" in get_query_plan(pruned_df, capsys)) == (max_runs == 1)
    for group_id, _, values in pruned_df.collect():
        np.testing.assert_array_equal(
            np.array(values, float), x[int(group_id), positions]
        )
