"""How single cells read. The odd texts are made up for the tests."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from haulcast.functions import cells
from haulcast.operators.indicators import filter_data_rows
from haulcast.session import create_lookup_table

MARCH = date(2025, 3, 1)


def evaluate_expression(spark, expression, texts):
    return dict(
        create_lookup_table(spark, [(text,) for text in texts], "cell string")
        .select("cell", expression)
        .collect()
    )


def test_numbers(spark):
    numbers = {"7": 7, "+7.": 7, "-.5": -0.5, "\t1E2\xa0": 100, "0" * 40 + "1": 1}
    junk = dict.fromkeys(
        [
            None,
            "",
            ".",
            "nan",
            "1d",
            "0x10",
            "15-",
            "1e",
            "1 2",
            "\N{ARABIC-INDIC DIGIT THREE}",
        ]
    )
    readings = {
        "7,5": 7.5,
        "INF": math.inf,
        "-infinity": -math.inf,
        "1e999": math.inf,
        "9" * 400: math.inf,
    }
    texts = numbers | junk | readings
    assert evaluate_expression(
        spark, cells.parse_number("cell"), texts
    ) == numbers | junk | dict.fromkeys(readings)
    assert evaluate_expression(spark, cells.parse_measurement("cell"), texts) == texts


def test_months(spark):
    valid = dict.fromkeys(["202503", "2025-03", "\N{EM SPACE}2025/03\n"], MARCH) | {
        "219912": date(2199, 12, 1)
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "20253",
            "202513",
            "202500",
            "189912",
            "220001",
            "202503.0",
            "2025-03-01",
        ]
    )
    assert (
        evaluate_expression(spark, cells.parse_month("cell"), valid | invalid)
        == valid | invalid
    )


def test_months_from_a_year_and_a_month_column(spark):
    cases = {
        ("2025", "3"): MARCH,
        (" 2025", "03 "): MARCH,
        (None, "202503"): MARCH,
        ("1999", "202503"): MARCH,
    }
    cases |= dict.fromkeys(
        [(None, "3"), ("2025", None), ("2025", "123"), ("2025", "202513"), ("25", "3")]
    )
    table = create_lookup_table(spark, cases, "amsyear string, amsmon string")
    assert {
        row[:2]: row[2]
        for row in table.select("*", cells.parse_month_column(table.columns)).collect()
    } == cases


def test_paths(spark):
    cases = {
        "A-B-C-G-E-X-Y": ["G", "E"],
        "A-B-C-G-E": ["G", "E"],
        "A-B-G-E": ["G", "E"],
        " g -e\n": ["g", "e"],
        "A-B-C--E": [None, "E"],
        "A-G-": ["G", None],
        "-": [None, None],
        "ALONE": [None, None],
        None: [None, None],
    }
    assert (
        evaluate_expression(
            spark,
            F.array(
                cells.extract_group_from_path("cell"),
                cells.extract_asset_from_path("cell"),
            ),
            cases,
        )
        == cases
    )


def test_name_keys(spark):
    cases = {
        "Ano Mês": "ANOMES",
        "ANO_MES": "ANOMES",
        "df (real)": "DFREAL",
        "Nº ²": "NO2",
        "§": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, cells.normalize_name(F.col("cell")), cases) == cases
    )


@pytest.mark.parametrize(
    ("asset", "note", "wanted"),
    [
        (" TK1-CARGA.. ", None, ["TK1"]),
        ("TK1.-CARGA-CARGA", None, ["TK1.-CARGA"]),
        ("tk1-carga", None, ["tk1-carga"]),
        ("TO", "TAL", ["TO"]),
        ("-CARGA.", None, []),
        ("TK1", "\N{LATIN SMALL LIGATURE FI}ltro", []),
        ("TK1", "x" * 100_000 + "subtótal", []),
    ],
    ids=range(7),
)
def test_asset_codes_and_footers(spark, asset, note, wanted):
    rows = create_lookup_table(
        spark,
        [("202503", asset, note)],
        "ano_mes string, equipamento string, note string",
    )
    assert [
        row.asset_id for row in filter_data_rows(rows, rows.columns).collect()
    ] == wanted
