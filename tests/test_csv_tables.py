"""Tests for CSV import with schema inference. All files, including the malformed ones, are synthetic."""

import math
import re
from collections import defaultdict
from datetime import date

import pytest

from closebell.plans import csv_tables
from closebell.plans.csv_tables import import_unknown_csv_files
from tests.awkward_data import make_edge_case_tables
from tests.rows import write_landed_tables, stored, values, write_tree

UNKNOWN_SCHEMA_FILES = {
    "fx/a.csv": "pair,rate,lots,since,note\r\nEURUSD,1,+7,0001-01-01,\r\nshort\r\nUSDJPY,2,007,2024-02-29,n/a\r\n",
    "fx/deep/b.csv": "rate,lots,rate,spread\n1.5,9223372036854775807,x,NA\n\nrate,lots,rate,spread\n-2e3,null,x,.5\n",
    "fx/header only.csv": "since,unused",
    "fx/.no header.csv": "\nlost,line\n",
    "fx/_empty.csv": "",
    "Odd [names]/a.csv": "RSI,rsi,,line_no,commit,a.b `c`,old\n1,x,2,3,4,9223372036854775808,2023-02-29\n",
    "stray.txt": "just words\n ünïcode\nZebra\n1e999",
}


def reference_column_type(cells: list[str]) -> str:
    def is_date(cell: str) -> bool:
        try:
            return date.fromisoformat(cell).isoformat() == cell
        except ValueError:
            return False

    type_checks = {
        "empty": lambda cell: False,
        "bigint": lambda cell: re.fullmatch("[+-]?[0-9]+", cell)
        and -(2**63) <= int(cell) < 2**63,
        "double": lambda cell: re.fullmatch(
            r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell
        )
        and math.isfinite(float(cell)),
        "date": is_date,
    }
    return next(
        (
            type_name
            for type_name, check in type_checks.items()
            if all(map(check, cells))
        ),
        "string",
    )


def reference_profiles(bodies: dict[str, str]) -> list[tuple]:
    columns, cells_by_column = [], defaultdict(list)
    for key, body in bodies.items():
        header, *lines = (line.split(",") for line in re.split("\r?\n", body))
        rows = [
            cells
            for cells in lines
            if cells not in ([""], header) and len(cells) == len(header)
        ]
        dataset = key.partition("/")[0] if "/" in key else ""
        for name in set(header) if header != [""] else ():
            cells = (row[header.index(name)] for row in rows)
            non_null = [
                cell
                for cell in cells
                if cell not in ("", "n/a", "N/A", "NA", "NaN", "nan", "NULL", "null")
            ]
            columns.append(
                (
                    key,
                    name,
                    dataset,
                    header.index(name) + 1,
                    non_null,
                    len(rows) - len(non_null),
                )
            )
            cells_by_column[dataset, name] += non_null
    profiles = []
    for key, name, dataset, position, non_null, null_count in columns:
        merged_type = reference_column_type(cells_by_column[dataset, name])
        numbers, texts = (
            (list(map(float, non_null)), [])
            if merged_type in ("bigint", "double")
            else ([], non_null)
        )
        bounds = [
            agg(column_values, default=None)
            for column_values in (numbers, texts)
            for agg in (min, max)
        ]
        profiles.append(
            (
                key,
                name,
                dataset,
                position,
                reference_column_type(non_null),
                merged_type,
                len(non_null),
                null_count,
                *bounds,
            )
        )
    return sorted(profiles)


def test_directory_import_matches_reference_schema_inference(
    spark, tmp_path, out, no_shared_folder
):
    bodies = UNKNOWN_SCHEMA_FILES | {
        file["object_key"]: file["body"]
        for file in make_edge_case_tables()["csv_files"]
    }
    files_dir = write_tree(
        tmp_path / "files", {key: body.encode() for key, body in bodies.items()}
    )
    profiles_df = import_unknown_csv_files(spark, str(tmp_path), out, files_dir)
    assert values(profiles_df, *profiles_df.columns) == reference_profiles(bodies)

    rates_df = stored(spark, out, "csv_tables/fx")
    assert dict(rates_df.dtypes) == {
        **{
            "object_key": "string",
            "line_no": "int",
            "pair": "string",
            "rate": "double",
            "lots": "bigint",
        },
        **{"since": "date", "spread": "double", "note": "string", "unused": "string"},
    }
    assert values(
        rates_df, "object_key", "line_no", "rate", "lots", "since", "spread"
    ) == [
        ("fx/a.csv", 2, 1.0, 7, date(1, 1, 1), None),
        ("fx/a.csv", 4, 2.0, 7, date(2024, 2, 29), None),
        ("fx/deep/b.csv", 2, 1.5, 2**63 - 1, None, None),
        ("fx/deep/b.csv", 5, -2000.0, None, None, 0.5),
    ]
    catalog_df = stored(spark, out, "csv_catalog")
    (table_name,) = values(catalog_df.filter("column_name = 'commit'"), "table_name")
    name_pairs = values(
        catalog_df.filter(catalog_df.table_name == table_name),
        "column_name",
        "stored_name",
    )
    (row,) = stored(spark, out, f"csv_tables/{table_name}").collect()
    assert [row[stored_name] for _, stored_name in name_pairs] == [
        2,
        1,
        2.0**63,
        4,
        3,
        "2023-02-29",
        "x",
    ]

    fx_filter = "object_key like 'fx/%'"
    assert values(
        stored(spark, out, "quarantined_csv_lines").filter(fx_filter),
        "object_key",
        "line_no",
        "reason",
    ) == [
        ("fx/.no header.csv", 2, "no_header"),
        ("fx/a.csv", 3, "wrong_field_count"),
    ]
    headerless_keys = values(
        stored(spark, out, "headerless_csv_files").filter(fx_filter), "object_key"
    )
    assert headerless_keys == ["fx/.no header.csv", "fx/_empty.csv"]


def test_reimport_replaces_rows_per_file_and_widens_types_losslessly(
    spark, tmp_path, out
):
    def import_and_read_codes(**bodies: str) -> list:
        files = [
            {"object_key": f"codes/{name}", "body": body}
            for name, body in bodies.items()
        ]
        import_unknown_csv_files(
            spark, write_landed_tables(tmp_path / "data", csv_files=files), out
        )
        return values(stored(spark, out, "csv_tables/codes"), "code")

    assert import_and_read_codes(a="code\n007\n", b="code\n1\n2\n", c="code\n3\n") == [
        1,
        2,
        3,
        7,
    ]
    assert import_and_read_codes(b="code\n1\n2\n", c="") == [1, 2, 7]
    assert import_and_read_codes(d="name,code\nx,A1\n") == ["007", "1", "2", "A1"]


def test_raises_when_column_limit_is_exceeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_tables, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="over 2 different columns"):
        import_unknown_csv_files(
            spark,
            write_landed_tables(
                tmp_path, csv_files=[{"object_key": "a", "body": "1,2,3"}]
            ),
        )
