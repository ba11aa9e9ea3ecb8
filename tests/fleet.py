"""A small fleet and its delivered files. Every name, number and defect here is made up for the tests.

Next month's availability follows this month's running hours, and next month's time between failures
follows last month's pending hours. Group G0 holds over a third of the assets, G3 starts late and G4 pauses.
"""

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from haulcast.settings import (
    DRIVER_FIELDS,
    MEASURES,
    SOURCES,
    UNIVERSES,
    Candidate,
    Settings,
)

N_MONTHS = 30
ASSETS_PER_GROUP = {"G0": 7, "G1": 3, "G2": 2, "G3": 2, "G4": 2, "G5": 1}
EDGE_CASE_CELLS = [
    "92,5",
    " 7. ",
    ".5",
    "1e1",
    "inf",
    "-Infinity",
    "1e999",
    "-3",
    "150",
    "nan",
    "1d",
    "",
    None,
    "0",
    "-0",
]

# Use the default elastic net candidates plus small tree ensembles.
SMALL_TREE_CANDIDATES = (
    Candidate("random_forest", n_trees=3, max_depth=2),
    Candidate("boosted_trees", n_trees=2, max_depth=2),
)
FAST_SETTINGS = Settings(
    grid=Settings().grid[:4] + SMALL_TREE_CANDIDATES,
    untuned=Settings().untuned[:1] + SMALL_TREE_CANDIDATES,
)

TABLE_COLUMNS = {
    "fleet_indicators": [
        "row_id",
        "universe",
        "ano_mes",
        "equipamento",
        *MEASURES,
        "loaded_at",
    ],
    "ams_counter": [
        "point",
        "tplnr",
        "calmonth",
        "imaindi383",
        "utilizacao",
        "rotacao",
        "loaded_at",
    ],
    "ams_calendar": [
        "tplnr",
        "amsyear",
        "amsmon",
        "imaindi265",
        "iteosmpt",
        "data_realizacao",
        "loaded_at",
    ],
    "amc_notifications": [
        "qmnum",
        "tplnr",
        "calmonth",
        "imaindi189",
        "qmtxt",
        "loaded_at",
    ],
    "apr_activities": [
        "aufpl",
        "tplnr",
        "calmonth",
        "imaindi63",
        "hh_meta",
        "fsavd",
        "loaded_at",
    ],
    "backlog_orders": [
        "aufnr",
        "tplnr",
        "calmonth",
        "mandt",
        "priok",
        "venc_new",
        "dias_para_venc_new",
        "imaindi37",
        "imaindi381",
        "imaindi401",
        "loaded_at",
    ],
    "group_map": ["equipamento", "grupo"],
    "feature_specs": [
        "spec_id",
        "spec_name",
        "source_name",
        "field_names",
        "row_transform",
        "aggregation",
        "semantic_status",
    ],
    "field_dictionary": [
        "entry_id",
        "source_name",
        "field_name",
        "semantic_status",
        "leakage_risk",
        "availability",
    ],
    "landing_files": [
        "file_id",
        "delivery_id",
        "source_name",
        "file_name",
        "file_bytes",
        "received_at",
    ],
}
COLUMN_TYPES = {
    **dict.fromkeys(
        ["row_id", "point", "qmnum", "aufpl", "aufnr", "spec_id", "entry_id"],
        pa.int64(),
    ),
    **dict.fromkeys(["file_id", "delivery_id"], pa.int64()),
    **dict.fromkeys(["loaded_at", "received_at"], pa.timestamp("us")),
    "field_names": pa.list_(pa.string()),
    "file_bytes": pa.binary(),
}


def write_table(path, table_name, rows):
    """Write rows (dicts, or tuples in column order) to a Parquet file. Missing values are written as null."""
    schema = pa.schema(
        [
            (column, COLUMN_TYPES.get(column, pa.string()))
            for column in TABLE_COLUMNS[table_name]
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir, tables):
    """Write every table and return the directory path. Tables missing from `tables` are written empty."""
    for name in TABLE_COLUMNS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def _make_operational_row(rng, source, location_path, month, driver_level, record_id):
    days_until_due = int(rng.integers(-40, 60))
    return {
        **dict.fromkeys(["point", "qmnum", "aufpl", "aufnr"], record_id),
        "tplnr": location_path,
        "calmonth": month.strftime(rng.choice(["%Y%m", "%Y-%m", "%Y/%m"])),
        "amsyear": str(month.year),
        "amsmon": str(rng.choice([str(month.month), f"{month:%m}", f"{month:%Y%m}"])),
        DRIVER_FIELDS[source]: str(driver_level + rng.integers(-4, 5) / 4),
        "utilizacao": str(rng.integers(40, 95)),
        "rotacao": str(rng.integers(15, 19) * 100),
        "iteosmpt": str(rng.choice(["NO PRAZO", "ATRASADO"])),
        "data_realizacao": f"{month:%Y-%m}-20",
        "qmtxt": f"vazamento {record_id}",
        "hh_meta": str(rng.integers(1, 9)),
        "fsavd": f"{month.year}-01-15",
        "mandt": "310",
        "priok": rng.choice(["1", "2", "3", None]),
        "venc_new": "A_VENCER" if days_until_due >= 0 else "VENCIDA",
        "dias_para_venc_new": str(days_until_due),
        "imaindi381": str(rng.integers(0, 5)),
        "loaded_at": month + timedelta(days=33 if rng.random() > 0.05 else 95),
    }


def build_fleet(odd_rows=True):
    rng = np.random.default_rng(7)
    tables = {name: [] for name in TABLE_COLUMNS}
    for group, n_assets in ASSETS_PER_GROUP.items():
        levels = {source: rng.integers(20, 60, N_MONTHS) for source in SOURCES}
        for asset_idx in range(n_assets):
            asset = f"{group}X{asset_idx}"
            path = f"SITE-MINE-PIT-{group}-{asset}"
            tables["group_map"] += [(asset, group), (path, group)]
            for month_idx in range(8 if group == "G3" else 0, N_MONTHS):
                month = datetime(2024 + month_idx // 12, month_idx % 12 + 1, 1)
                values = {name: rng.uniform(5, 95) for name in MEASURES}
                values["df_real"] = (
                    45 + 0.8 * levels["ams_counter"][month_idx - 1] + rng.normal(0, 1)
                )
                values["mtbf_real"] = (
                    200 - 2 * levels["backlog_orders"][month_idx - 2] + rng.normal(0, 3)
                )
                values["nic_vmina"] = rng.poisson(2)
                tables["fleet_indicators"].append(
                    {
                        "universe": UNIVERSES[asset_idx % 4],
                        "ano_mes": f"{month:%Y%m}",
                        "equipamento": asset,
                        **{name: f"{value:.2f}" for name, value in values.items()},
                    }
                )
                for source in SOURCES:
                    is_gap = (group == "G4" and month_idx in (14, 15)) or (
                        source == "amc_notifications" and month_idx < 3
                    )
                    for _ in range(0 if is_gap else 2):
                        row = _make_operational_row(
                            rng,
                            source,
                            path,
                            month,
                            levels[source][month_idx],
                            len(tables[source]),
                        )
                        tables[source].append(row)
    tables["field_dictionary"] = [
        (entry_id, source, field, "confirmado", "baixo", "imediata")
        for entry_id, (source, field) in enumerate(DRIVER_FIELDS.items(), start=10)
    ]
    tables["feature_specs"] = [
        (
            1,
            "load",
            "backlog_orders",
            ["imaindi37", "imaindi401"],
            "sum",
            None,
            "confirmado",
        ),
        (
            2,
            "overrun",
            "apr_activities",
            ["imaindi63", "hh_meta"],
            "difference",
            "median",
            None,
        ),
    ]
    if odd_rows:
        _add_edge_case_rows(tables)
    for row_id, row in enumerate(tables["fleet_indicators"]):
        row.update(row_id=row_id, loaded_at=datetime(2026, 7, 2))
    return tables


def _add_edge_case_rows(tables):
    indicators = tables["fleet_indicators"]
    del indicators[40:42], indicators[-4:]
    for i, cell in enumerate(EDGE_CASE_CELLS):
        indicators[7 * i + 8].update(
            df_real=cell, mttr=cell, uf_meta=cell, hm_meta=cell
        )
    edge_case_overrides = [
        {"equipamento": "G0X1-CARGA.. "},
        {"equipamento": "\tG0X1\xa0", "df_real": None},
        {"equipamento": "g0-x1"},
        {"equipamento": "NOWHERE"},
        {"equipamento": " "},
        {"equipamento": None},
        {"equipamento": "Subtotal"},
        {"mps": "Fíltros aplicados"},
        {"ano_mes": "202513"},
        {"ano_mes": "20251"},
        {"ano_mes": " 2025/03 "},
        {},
    ]
    indicators += [indicators[50] | override for override in edge_case_overrides] + [
        {"universe": "infra"}
    ]

    edge_case_paths = [
        None,
        "",
        "ALONE",
        "G1-G1X0",
        "A-B-C--G1X0",
        "A-B-C- G1 -G1X0-MOTOR",
        "site-mine-pit-g1-g1x0",
        "A-G2-",
    ]
    edge_case_months = [None, "", "202503.0", "189912", "\xa02025-03 "]
    for source, field in DRIVER_FIELDS.items():
        rows = tables[source]
        base_row = rows[30]
        rows += [base_row | {"tplnr": path} for path in edge_case_paths]
        rows += [
            base_row | {"calmonth": month, "amsmon": month}
            for month in edge_case_months
        ]
        rows += [base_row | {field: cell} for cell in EDGE_CASE_CELLS]
        rows += [base_row | {"tplnr": "SITE-MINE-PIT-G2-G5X0"}] * 12 + [rows[0]] * 40
        rows += [
            base_row | {"venc_new": text, "qmtxt": "x\n" * 5000 + text}
            for text in ("", " vencida", "Metá")
        ]
        rows += [
            base_row | {"amsyear": None, "amsmon": month} for month in ("3", "202503")
        ]
    tables["group_map"][3] = ("SITE-MINE-PIT-G0-G0X1 ", " G1")
    tables["group_map"] += [
        ("G1X0", "G1"),
        (" SITE-MINE-PIT-G1-G1X1", None),
        (None, "G1"),
        (" ", ""),
        ("LONE", " "),
    ]
    tables["field_dictionary"] += [
        (1, "backlog_orders", "imaindi37", "nao_confirmado", "alto", None),
        (20, "ams_calendar", "iteosmpt", None, " ALTO ", None),
        (21, "backlog_orders", "imaindi381", " Confirmado", "", "Depois "),
        (22, None, None, None, None, None),
    ]
    tables["feature_specs"] += [
        (
            3,
            "load",
            "backlog_orders",
            ["imaindi381", "imaindi381"],
            "mean",
            "nunique",
            None,
        ),
        (4, "nothing", "backlog_orders", ["imaindi401"], "mean", "max", None),
        (5, " ", "backlog_orders", ["imaindi37"], "sum", "sum", None),
        (6, "by_order", "backlog_orders", ["aufnr"], "sum", "sum", None),
        (7, "tyres", "tyre_log", ["depth"], "sum", "sum", None),
        (8, "gap", "apr_activities", ["imaindi63"], "difference", "sum", None),
        (9, "spread", "apr_activities", ["imaindi63", None], "sum", "spread", None),
        (10, None, None, None, None, None, None),
    ]


def build_workbook(rows, sheet_name="Export", shared=True):
    """Return the bytes of an XLSX file whose second sheet holds `rows`, a mapping of row number to cell values."""
    shared_strings, row_xml = [], []
    for row_no, cells in rows.items():
        row_xml.append(f'<row r="{row_no}">')
        for col_idx, cell in enumerate(cells):
            cell_ref = f"{chr(64 + col_idx // 26) if col_idx >= 26 else ''}{chr(65 + col_idx % 26)}{row_no}"
            if isinstance(cell, str):
                runs = "".join(
                    f'<r><t xml:space="preserve">{escape(part)}</t></r>'
                    for part in (cell[:2], cell[2:])
                )
                content = (
                    f't="s"><v>{len(shared_strings)}</v>'
                    if shared
                    else f't="inlineStr"><is>{runs}</is>'
                )
                row_xml.append(f'<c r="{cell_ref}" {content}</c>')
                shared_strings.append(f"<si>{runs}<rPh><t>phonetic hint</t></rPh></si>")
            elif cell is not None:
                row_xml.append(f'<c r="{cell_ref}"><v>{cell}</v></c>')
        row_xml.append("</row>")

    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_ns} xmlns:r="{rels_ns}"><sheets><sheet name="Cover" r:id="a"/>'
        f'<sheet name="{sheet_name}" r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/cover.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/data.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="strings.xml"/></Relationships>',
        "xl/worksheets/cover.xml": f"<worksheet {main_ns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/worksheets/data.xml": f"<worksheet {main_ns}><sheetData>{''.join(row_xml)}</sheetData></worksheet>",
        "xl/strings.xml": f"<sst {main_ns}>{''.join(shared_strings)}</sst>",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def landing_files(*files):
    """Build `landing_files` rows from (delivery_id, source, content) tuples, with file IDs starting at 1."""
    return [
        (file_id, delivery_id, source, f"file {file_id}", content, datetime(2026, 7, 2))
        for file_id, (delivery_id, source, content) in enumerate(files, start=1)
    ]
