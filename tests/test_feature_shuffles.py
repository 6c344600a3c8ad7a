"""Tests that each step from feeds to staged examples shuffles a bar once, even for skewed symbols."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from closebell.plans import training
from closebell.sources import feed_history
from tests.reads import count_rows_shuffled
from tests.rows import day, vendor_fetch_rows, write_landed_tables, values
from tests.test_scaling import settings

DAYS = 2_000


def test_training_from_stored_features_shuffles_bars_three_times_and_readings_twice(
    spark, tmp_path, out
):
    rng = random.Random(0)
    symbols = "ABCD"
    initial_conf = spark.conf.getAll
    bars = [
        bar
        for symbol in symbols
        for bar in vendor_fetch_rows(
            symbol, [rng.uniform(5, 9) for _ in range(DAYS)], first=-DAYS
        )
    ]
    readings = [bar | {"series_name": "SMA", "reading": 7.0} for bar in bars]
    csv_body = "\n".join(
        [
            "Datum,Schluss,Schluss naechster Tag",
            *(f"{day(-n)},{n},{n + 1}" for n in range(1, 41)),
        ]
    )
    csv_files = [{"object_key": "data/data_A.csv", "body": csv_body}]
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=bars,
        vendor_indicators=readings,
        csv_files=csv_files,
    )

    def train() -> None:
        predictions_df = training.train_from_stored_features(
            spark, data_dir, out, spec="next_close_linear"
        )
        assert predictions_df.count() == len(bars) - len(symbols) + 40

    # Prevent size-based broadcast joins to simulate large tables.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert (
            count_rows_shuffled(spark, tmp_path / "events", train)
            < 3 * len(bars) + 2 * len(readings) + 1_000
        )
    assert not any(
        "CoPartition" in key for key in spark.conf.getAll.keys() - initial_conf.keys()
    )


def test_skewed_symbol_is_ingested_by_multiple_tasks_and_keeps_latest_bars(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed_history, "ROWS_PER_LANE", 200)
    bars = [
        bar
        for fetch_day in range(1, 21)
        for bar in vendor_fetch_rows("A", [float(fetch_day)] * 100, fetch_day)
    ]
    bars += [bars[0] | {"day_text": text} for text in (None, None, "soon")]
    history = feed_history.FeedHistory(spark, str(tmp_path / "history"), "vendor_bars")
    history.follow(write_landed_tables(tmp_path / "data", vendor_bars=bars))
    latest_closes = [(day(offset).isoformat(), 20.0) for offset in range(100)]
    assert (
        values(history.read(), "day_text", "close_px") == latest_closes
        and history.undated_rows == 3
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(history.path).rglob("part-*")
        )
        < 50
    )
