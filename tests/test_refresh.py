"""Refreshing or exporting a subset of stocks leaves the other stocks' files unchanged."""

import csv
from pathlib import Path

import pytest

from closebell.operators.gate import PriceRange, in_bounds
from closebell.plans import ingest, ingest_sql
from closebell.plans.refresh import refresh_stocks_job
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.rows import (
    day,
    vendor_fetch_rows,
    write_landed_tables,
    stored,
    values,
    vendor_bar,
)


def get_file_states(out: str, export_name: str) -> dict[str, tuple]:
    """Map each file's relative path to its content, inode and mtime, so that rewrites can be detected."""
    files = (file for file in Path(out, export_name).rglob("*") if file.is_file())
    return {
        str(file.relative_to(Path(out, export_name))): (
            file.read_text(),
            file.stat().st_ino,
            file.stat().st_mtime_ns,
        )
        for file in files
    }


def test_full_refresh_matches_published_features(spark, awkward_dir):
    result_df = refresh_stocks_job(spark, awkward_dir).filter(
        "outcome = 'refreshed' and failed_column is null"
    )
    expected = run_duckdb_query(awkward_dir, ingest_sql.PUBLISH_VENDOR_FEATURES)
    assert_same_rows(result_df.drop("outcome", "failed_column"), expected)


def test_refresh_replaces_only_requested_stocks_that_pass_range_checks(
    spark, tmp_path, out, no_shared_folder
):
    initial_bars = [
        bar for symbol in "ABC" for bar in vendor_fetch_rows(symbol, [10.0])
    ]
    refresh_stocks_job(
        spark, write_landed_tables(tmp_path / "monday", vendor_bars=initial_bars), out
    )
    before = get_file_states(out, "feature_files")

    new_bars = [
        vendor_bar("A", 1, 11.0, high_px=8000.0, open_px=9.0),
        vendor_bar("B", 1, 11.0, low_px=4.0),
    ]
    new_bars += [
        vendor_bar("C", 1),
        *(vendor_bar(symbol, 0, day_text="today") for symbol in "AC"),
    ]
    ranges = PriceRange("high_px", 1, 9000), PriceRange.parse("low_px=5:50")
    tuesday_dir = write_landed_tables(
        tmp_path / "tuesday", vendor_bars=initial_bars + new_bars
    )
    for _ in range(2):
        result_df = refresh_stocks_job(
            spark, tuesday_dir, out, ("A", "B", "A", "NONE"), ranges
        )
    assert values(result_df, "symbol", "close_px", "outcome", "failed_column") == [
        ("A", 10.0, "refreshed", None),
        ("A", 11.0, "refreshed", None),
        ("B", 10.0, "kept", "low_px"),
        ("C", 10.0, "untouched", None),
    ]
    after = get_file_states(out, "feature_files")
    updated_path = "symbol=A/data_Company.csv"
    assert after == before | {updated_path: after[updated_path]}
    rows = [
        (row["Datum"], row["Status"], row["Empfehlung"])
        for row in csv.DictReader(after[updated_path][0].splitlines())
    ]
    assert rows == [
        ("2024-01-01", "gefallen", "verkaufen"),
        ("2024-01-02", "gestiegen", "kaufen"),
    ]
    rejected_df = stored(spark, out, "refresh_verdicts").filter("not accepted")
    assert values(
        rejected_df,
        "symbol",
        "reason",
        "failed_column",
        "failed_value",
        "lower_bound",
        "upper_bound",
    ) == [
        ("B", "out_of_bounds", "low_px", 4.0, 5.0, 50.0),
        ("NONE", "no_bar", None, None, None, None),
    ]
    assert values(stored(spark, out, "refresh_quarantine"), "symbol", "day_text") == [
        ("A", "today")
    ]


def test_path_unsafe_names_are_exported_to_distinct_files(spark, tmp_path, out):
    # The symbols and company names are synthetic and deliberately path-like.
    companies = {
        "../up": "a/../../b",
        ".._up": "ü" * 200,
        "": "nul\0",
        "x" * 300: "100% [AG]",
    }
    tables = {
        "vendor_bars": [vendor_bar(symbol, 0) for symbol in companies],
        "symbol_directory": [
            {"symbol": symbol, "company": company}
            for symbol, company in companies.items()
        ],
    }
    result_df = refresh_stocks_job(
        spark, write_landed_tables(tmp_path / "data", **tables), out
    )
    assert dict(values(result_df, "symbol", "company")) == companies
    assert [
        path.count("/")
        for path in get_file_states(out, "feature_files")
        if path.endswith(".csv")
    ] == [1] * 4


def test_reexporting_one_stock_leaves_other_files_unchanged(spark, tmp_path, out):
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=vendor_fetch_rows("A", [1.0, 2.0])
        + vendor_fetch_rows("B", [3.0, 4.0]),
    )
    ingest.extract_training_history(spark, data_dir, out, day(0))
    before = get_file_states(out, "training_files")
    assert values(
        ingest.extract_training_history(spark, data_dir, out, day(1), ("B",)),
        "close_px",
    ) == [3.0, 4.0]
    after = get_file_states(out, "training_files")
    updated_path = "symbol=B/data_Company.csv"
    assert (
        after == before | {updated_path: after[updated_path]}
        and after[updated_path][0].count("\n") == 3
    )
    assert values(stored(spark, out, "training_history"), "close_px") == [1.0, 3.0, 4.0]


@pytest.mark.parametrize(
    "texts",
    [
        ["volume=1:2"],
        ["low_px=2:1"],
        ["low_px=nan:1"],
        ["low_px=1"],
        ["low_px=1:2"] * 2,
    ],
)
def test_invalid_price_ranges_are_rejected(spark, texts):
    with pytest.raises(ValueError):
        in_bounds([PriceRange.parse(text) for text in texts])
