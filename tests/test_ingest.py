"""Tests for ingest job outputs and rerun behavior."""

import csv
import json
from pathlib import Path

import pytest

from closebell.plans import datasets, ingest, serving
from closebell.plans.common_sql import FEATURES
from closebell.sources.commits import get_current_export_path
from closebell.sources.feature_files import read_feature_files
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.rows import (
    broker_bar,
    day,
    vendor_fetch_rows,
    write_landed_tables,
    stored,
    values,
    vendor_bar,
)


def test_rejected_symbol_keeps_previously_published_features(spark, tmp_path, out):
    monday_dir = write_landed_tables(
        tmp_path / "monday",
        vendor_bars=vendor_fetch_rows("A", [1.0, 2.0, 3.0])
        + vendor_fetch_rows("B", [5.0]),
    )
    bars = [
        *vendor_fetch_rows("A", [7.0, 8.0]),
        *vendor_fetch_rows("B", [6.0, 6000.0]),
        vendor_bar("A", 0, day_text="1.1.2024"),
    ]
    tuesday_dir = write_landed_tables(tmp_path / "tuesday", vendor_bars=bars)
    ingest.publish_vendor_features(spark, monday_dir, out)
    for _ in range(2):
        assert values(
            ingest.publish_vendor_features(spark, tuesday_dir, out), "close_px"
        ) == [7.0, 8.0]
        assert values(stored(spark, out, "features"), "symbol", "close_px") == [
            ("A", 7),
            ("A", 8),
            ("B", 5),
        ]
        assert values(stored(spark, out, "rejected_symbols"), "symbol", "reason") == [
            ("B", "out_of_bounds")
        ]
        assert values(stored(spark, out, "quarantined_rows"), "feed", "day_text") == [
            ("bars", "1.1.2024")
        ]
    assert (
        ingest.publish_vendor_features(
            spark, tuesday_dir, out, enforce_bounds=False
        ).count()
        == 4
    )


def test_incremental_publish_writes_only_refetched_symbol_and_returns_all_symbols(
    spark, tmp_path, out
):
    monday_bars = vendor_fetch_rows("A", [1.0, 2.0]) + vendor_fetch_rows("B", [5.0])
    ingest.publish_vendor_features(
        spark, write_landed_tables(tmp_path / "monday", vendor_bars=monday_bars), out
    )
    tuesday_dir = write_landed_tables(
        tmp_path / "tuesday",
        vendor_bars=monday_bars + vendor_fetch_rows("B", [5.5, 6.0], 101),
    )
    for _ in range(2):
        assert values(
            ingest.publish_vendor_features(spark, tuesday_dir, out), "close_px"
        ) == [1.0, 2.0, 5.5, 6.0]
    _, second_commit_dir = sorted(Path(out, "features").iterdir())
    assert values(spark.read.parquet(str(second_commit_dir)), "symbol") == ["B", "B"]


def test_training_export_writes_one_sorted_german_csv_per_symbol(
    spark, awkward_dir, out
):
    result_df = ingest.extract_training_history(spark, awkward_dir, out).drop("warned")
    assert_same_rows(
        read_feature_files(spark, f"{out}/training_files", dict(result_df.dtypes)),
        result_df,
    )
    files = list(Path(out, "training_files").glob("symbol=*/data_*.csv"))
    assert len(files) == result_df.select("symbol").distinct().count()
    for file in files:
        rows = list(csv.DictReader(file.read_text().splitlines()))
        assert [row["Datum"] for row in rows] == sorted(row["Datum"] for row in rows)
        label_pairs = {(row["Status"], row["Empfehlung"]) for row in rows}
        assert label_pairs <= {("gestiegen", "kaufen"), ("gefallen", "verkaufen")}


def test_broker_export_overwrites_files_and_reports_problems(spark, tmp_path, out):
    bars = [
        broker_bar("A", 0),
        broker_bar("A", 1),
        broker_bar("A", 2, 0.5),
        broker_bar("B", 0, None),
    ]
    data_dir = write_landed_tables(tmp_path / "data", broker_bars=bars)
    ingest.extract_broker_features(spark, data_dir, out, day(0), day(1))
    second_run_df = ingest.extract_broker_features(spark, data_dir, out, day(1), day(2))
    exported_df = read_feature_files(
        spark, f"{out}/broker_files", dict(second_run_df.dtypes)
    )
    assert_same_rows(exported_df, second_run_df)
    warnings = values(stored(spark, out, "warnings"), "symbol", "warning")
    assert warnings == [("A", "out_of_bounds"), ("B", "no_bars_in_range")]
    with pytest.raises(ValueError, match="after its end"):
        ingest.extract_broker_features(spark, data_dir, out, day(2), day(1))


def test_upsert_is_idempotent_and_independent_of_merge_count(spark, awkward_dir, out):
    single_merge_df = ingest.upsert_vendor_bars(spark, awkward_dir, merges=1)
    assert_same_rows(
        ingest.upsert_vendor_bars(spark, awkward_dir, out, merges=5), single_merge_df
    )
    assert_same_rows(
        ingest.upsert_vendor_bars(spark, awkward_dir, out, merges=1), single_merge_df
    )


def test_chronological_split_is_partitioned_by_phase(spark, tmp_path, out):
    datasets.chronological_split(
        spark,
        write_landed_tables(
            tmp_path / "data", vendor_bars=vendor_fetch_rows("A", [1.0] * 23, first=-20)
        ),
        out,
    )
    export_dir = get_current_export_path(spark, f"{out}/splits")
    for phase, expected_count in {
        "training": 14,
        "validation": 3,
        "test": 3,
        "holdout": 2,
    }.items():
        assert (
            spark.read.parquet(f"{export_dir}/phase={phase}").count() == expected_count
        )


def test_stored_scaling_statistics_reproduce_input_vectors(spark, awkward_dir, out):
    datasets.input_scaling_statistics(spark, awkward_dir, out)
    vectors_df = datasets.model_input_vectors(
        spark, awkward_dir, scaling_dir=f"{out}/input_scaling"
    )
    assert_same_rows(vectors_df, datasets.model_input_vectors(spark, awkward_dir))


def test_scoring_payloads_deserialize_to_latest_features(spark, data_dir):
    expected = {
        row["symbol"]: {
            "Datum": [row["bar_date"].isoformat()],
            "Eroeffnung": [row["open_px"]],
            "Tageshoch": [row["high_px"]],
            "Tagestief": [row["low_px"]],
            "Schluss": [row["close_px"]],
            "Umsatz": [row["volume"]],
            **{name: [row[name.lower()]] for name in ("RSI", "SMA", "EMA", "DEMA")},
            "Differenz": [row["diff"]],
            "Status": ["gestiegen" if row["diff"] > 0 else "gefallen"],
            "Empfehlung": ["kaufen" if row["diff"] > 0 else "verkaufen"],
        }
        for row in run_duckdb_query(
            data_dir, f"WITH {FEATURES} SELECT * FROM newest"
        ).to_pylist()
    }
    rows = serving.scoring_payloads(spark, data_dir).collect()
    assert {row.symbol: json.loads(row.payload) for row in rows} == expected
    for row in rows:
        assert [row.bar_date.isoformat()] == expected[row.symbol]["Datum"]
        assert [row.close_px] == expected[row.symbol]["Schluss"]
