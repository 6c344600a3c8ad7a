"""Tests that incremental runs match a full recomputation and read only the affected data."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.operators import error_moments
from closebell.operators.accuracy import error_metrics
from closebell.operators.gate import PriceRange
from closebell.operators.logs import align_forecasts_with_targets
from closebell.plans import catch_up, daily, daily_sql, ingest, ingest_sql, serving
from closebell.plans.running_reports import refresh_error_moments
from closebell.session import cached
from closebell.sources import feed_history
from closebell.sources.landed import stream_landed
from closebell.sources.prediction_log import open_log
from closebell.sources.schemas import LOG_KEY, SCHEMAS
from closebell.sources.tables import Table
from closebell.streaming import (
    fetches,
    forecasts,
    forecasts_sql,
    indicators,
    indicators_sql,
)
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.reads import count_rows_read
from tests.rows import (
    arrow_table,
    broker_bar,
    close_plus_bias_model,
    day,
    vendor_fetch_rows,
    make_table_df,
    make_timestamp,
    log_entry,
    response,
    stored,
    values,
    vendor_bar,
)


def append_landed_files(data_dir: Path, name: str, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table. Initialize any other missing table with an empty file."""
    for table in SCHEMAS:
        table_dir = data_dir / f"{table}.parquet"
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(table, tables.get(table, [])), table_dir / f"{name}.parquet"
            )
    return str(data_dir)


def reading(symbol: str, day_offset: int, value: float, fetch_day: int = 100) -> dict:
    key = {
        "symbol": symbol,
        "series_name": "SMA",
        "day_text": day(day_offset).isoformat(),
    }
    return key | {"reading": value, "fetched_at": make_timestamp(fetch_day)}


def market(history_days: int) -> dict[str, list[dict]]:
    """Build two bars for A, long histories for 20 other symbols, and a long prediction log for A missing day -500."""
    rng = random.Random(0)
    other_symbols = [f"S{i}" for i in range(20)]
    history_offsets = range(-history_days, 0)
    logged_offsets = [offset for offset in range(-history_days, 1) if offset != -500]
    return {
        "vendor_bars": vendor_fetch_rows("A", [10.0, 11.0])
        + [
            vendor_bar(symbol, offset)
            for symbol in other_symbols
            for offset in history_offsets
        ],
        "vendor_indicators": [
            reading(symbol, offset, 5.0)
            for symbol in other_symbols
            for offset in history_offsets
        ],
        "saved_models": [close_plus_bias_model("m", "A")],
        "prediction_log": [
            log_entry(offset, offset, rng.uniform(5, 15), rng.uniform(5, 15))
            for offset in logged_offsets
        ],
        "model_responses": [
            response(offset, offset, '{"Schluss_predictions": 1}')
            for offset in logged_offsets
        ],
    }


def test_incremental_reads_do_not_grow_with_unchanged_history(
    spark, tmp_path, no_shared_folder
):
    tuesday_tables = {
        "vendor_bars": vendor_fetch_rows("A", [10.0, 11.0, 13.0], 101),
        "vendor_indicators": [reading("A", 2, 7.0)],
        "prediction_log": [log_entry(5, -500, 9.0, 12.0), log_entry(6, 1, 11.0, 12.5)],
        "model_responses": [
            response(7, 2, '{"Schluss_predictions": "hold"}', model_name="other")
        ],
    }

    def count_incremental_reads(history_days: int) -> int:
        base_dir = tmp_path / str(history_days)
        data_dir = append_landed_files(
            base_dir / "data", "monday", **market(history_days)
        )
        out = str(base_dir / "out")
        results = []

        def run_daily_jobs() -> None:
            serving.append_prediction_log(spark, data_dir, out)
            results.append(daily.daily_production_job(spark, data_dir, out))

        run_daily_jobs()
        append_landed_files(base_dir / "data", "tuesday", **tuesday_tables)
        rows_read = count_rows_read(spark, base_dir / "events", run_daily_jobs)
        assert_same_rows(
            results[-1], run_duckdb_query(data_dir, daily_sql.DAILY_PRODUCTION_JOB)
        )
        return rows_read

    with ThreadPoolExecutor() as pool:
        short_history_reads, long_history_reads = pool.map(
            count_incremental_reads, (1_000, 10_000)
        )
    assert 0 < long_history_reads <= short_history_reads < 5_000


def test_lookup_of_non_adjacent_symbols_prunes_other_buckets(
    spark, tmp_path, out, monkeypatch
):
    symbols = [f"S{i:03d}" for i in range(200)]
    history = feed_history.FeedHistory(spark, out, "vendor_bars")
    for bucket_bytes, fetch_day in [(1 << 20, 100), (300, 101)]:
        monkeypatch.setattr(feed_history, "BUCKET_BYTES", bucket_bytes)
        bars = [
            bar
            for symbol in symbols
            for bar in vendor_fetch_rows(
                symbol, [1.0] * (1 if fetch_day == 100 else 20), fetch_day
            )
        ]
        history.follow(
            append_landed_files(tmp_path / "data", str(fetch_day), vendor_bars=bars)
        )
    with cached(spark.sql("values ('S000'), ('S199') as stocks(symbol)")) as symbols_df:
        matched_df = history.of_stocks(symbols_df)
        assert (
            count_rows_read(spark, tmp_path / "events", matched_df.toArrow)
            < 200 * 21 / 6
        )
    assert matched_df.count() == 2 * 21


def test_incremental_publish_matches_full_recomputation(
    spark, tmp_path, out, monkeypatch
):
    landing_dir = tmp_path / "data"
    original_commit = Table._commit

    def fail_before_publish(table, rows, kind):
        if table.path in (f"{out}/features", f"{out}/absorbed_feed_files"):
            raise InterruptedError
        return original_commit(table, rows, kind)

    bars = (
        vendor_fetch_rows("A", [1.0, 2.0], first=1)
        + vendor_fetch_rows("B", [5.0])
        + vendor_fetch_rows("DEAR", [6000.0])
        + vendor_fetch_rows("FIXED", [0.0])
    )
    data_dir = append_landed_files(
        landing_dir, "1", vendor_bars=bars, vendor_indicators=[reading("NEW", 0, 3)]
    )
    ingest.publish_features(spark, data_dir, out)
    late_bars = vendor_fetch_rows("A", [7.0, 8.0, 0.0], 99)
    invalid_date_bar = vendor_bar("A", 0, day_text="soon")
    bars = [
        *late_bars,
        invalid_date_bar,
        *vendor_fetch_rows("FIXED", [4.0], 101),
        *vendor_fetch_rows("NEW", [9.0]),
    ]
    data_dir = append_landed_files(
        landing_dir,
        "batch [2]",
        vendor_bars=bars,
        vendor_indicators=[reading("B", 0, 4.5)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_before_publish)
        ingest.publish_features(spark, data_dir, out)

    published_df = ingest.publish_vendor_features(spark, data_dir, out)
    assert_same_rows(
        published_df, run_duckdb_query(data_dir, ingest_sql.PUBLISH_VENDOR_FEATURES)
    )
    assert values(stored(spark, out, "quarantined_rows"), "day_text") == ["soon"]
    wider_ranges = tuple(
        PriceRange(name, 1, 9000)
        for name in ("open_px", "high_px", "low_px", "close_px")
    )
    assert "DEAR" in values(
        ingest.publish_vendor_features(spark, data_dir, out, ranges=wider_ranges),
        "symbol",
    )


def test_moments_match_full_recomputation_after_late_data_and_reruns(spark, out):
    rng = random.Random(3)

    def sample_price(scenario: int) -> float | None:
        edge_values = [[], [None, 0.0, float("nan")], [1e6, None], [7.7] * 60][scenario]
        return rng.choice([rng.uniform(5, 15) for _ in range(6)] + edge_values)

    entries = []
    for entry_id in range(3_000):
        model_index = rng.randrange(120)
        prices = sample_price(model_index % 4), sample_price(model_index % 4)
        entries.append(
            log_entry(
                entry_id,
                rng.randrange(2 + model_index % 30),
                *prices,
                model_name=f"m{model_index}",
            )
        )
    rng.shuffle(entries)
    log = open_log(spark, out)
    for batch in (entries[:200], entries[200:2_800], entries[2_800:], []):
        states_df = refresh_error_moments(
            log.append(make_table_df(spark, "prediction_log", batch).coalesce(1)), out
        )
    expected_df = (
        align_forecasts_with_targets(log.read())
        .groupBy(*LOG_KEY)
        .agg(F.count("*").alias("aligned_rows"), *error_metrics())
    )
    assert_same_rows(
        error_moments.compute_state_metrics(states_df).filter("aligned_rows > 0"),
        expected_df,
    )


def test_retracted_max_stays_exact_but_corrected_outlier_requires_recomputation(spark):
    peak_closes = {"plain": 30.0, "absurd": 1e9}
    initial_entries = [
        log_entry(
            offset,
            offset,
            peak_close if offset == 5 else 10.0 + offset,
            10.0,
            model_name=name,
        )
        for name, peak_close in peak_closes.items()
        for offset in range(12)
    ]
    corrections = [
        log_entry(100, 5, 11.0, 10.0, model_name=name) for name in peak_closes
    ]
    states_df = error_moments.compute_log_states(
        make_table_df(spark, "prediction_log", initial_entries)
    )
    affected_df = error_moments.get_affected_states(
        states_df, make_table_df(spark, "prediction_log", corrections)
    )
    assert affected_df.first().affected_days == [day(4), day(5), day(6)]
    updated_df = error_moments.update_states(
        affected_df,
        make_table_df(spark, "prediction_log", initial_entries + corrections),
        F.expr("entry_id = 100"),
    )
    exact_metrics_df = error_moments.compute_state_metrics(
        updated_df.filter("is_exact")
    )
    assert values(exact_metrics_df, "model_name", "max_abs_error") == [("plain", 11)]


def test_catch_up_backfills_each_gap_once_and_daily_job_resumes(
    spark, tmp_path, out, monkeypatch
):
    models = [
        close_plus_bias_model("m", "A"),
        close_plus_bias_model("new", "A", trained_at=make_timestamp(4, 23)),
        close_plus_bias_model("x", "A", layers=[]),
    ]
    data_dir = append_landed_files(
        tmp_path / "data",
        "1",
        vendor_bars=vendor_fetch_rows(
            "A", [9.0, 10.0, 20.0, 9000.0, 40.0, 50.0], first=-1
        ),
        saved_models=models,
        prediction_log=[log_entry(1, 0, 10.0, None), log_entry(2, 3, 44.0, 45.0)],
    )
    original_append = Table.append

    def fail_before_append(table, rows):
        if Table(spark, f"{out}/reports").exists():
            raise InterruptedError
        return original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_before_append)
        catch_up.catch_up_logs_job(spark, data_dir, out)
    backfill_df = catch_up.catch_up_logs_job(spark, data_dir, out)
    assert values(
        backfill_df, "model_name", "bar_date", "appended", "prediction", "target"
    ) == [
        ("m", day(1), True, 21.0, 44.0),
        ("m", day(2), False, None, None),
        ("m", day(4), True, 51.0, None),
        ("new", day(4), True, 51.0, None),
    ]
    assert values(catch_up.catch_up_logs_job(spark, data_dir, out), "appended") == [
        False
    ]
    assert values(stored(spark, out, "missed_days"), "reason", "failed_value") == [
        ("out_of_bounds", 9000.0)
    ]
    assert values(stored(spark, out, "broken_models"), "model_name", "reason") == [
        ("x", "no_single_output")
    ]
    assert values(stored(spark, out, "reports"), "model_name", "pairs", "mae") == [
        ("m", 2, 14.0)
    ]

    daily.daily_production_job(
        spark,
        append_landed_files(
            tmp_path / "data", "2", vendor_bars=[vendor_bar("A", 5, 53.0)]
        ),
        out,
    )
    assert stored(spark, out, "prediction_log").count() == 7
    reports = values(
        stored(spark, out, "reports"), "model_name", "pairs", "mae", "summary.last_date"
    )
    assert reports == [("m", 3, 10.0, day(4)), ("new", 1, 2.0, day(5))]


def test_monitor_reads_state_only_for_keys_in_batch(spark, tmp_path, out):
    def run_monitor(name: str, entries: list[dict]) -> dict:
        source_dir = f"{append_landed_files(tmp_path / 'data', name, prediction_log=entries)}/prediction_log.parquet"
        query = forecasts.start_monitor(
            stream_landed(spark, source_dir, "prediction_log"), out
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    first_id = 2**62
    initial_entries = [
        log_entry(first_id + n, n % 3 * 2, n / 7, n / 9, model_name=f"m{n // 3}")
        for n in range(900)
    ]
    run_monitor("1", initial_entries)
    late_and_rerun_entries = [
        log_entry(first_id + 901 + n, n + 1, 5.0, 6.0, model_name="m7")
        for n in range(2)
    ]
    state_metrics = []
    assert (
        count_rows_read(
            spark,
            tmp_path / "events",
            lambda: state_metrics.append(run_monitor("2", late_and_rerun_entries)),
        )
        == 2
    )
    assert (state_metrics[0]["numRowsTotal"], state_metrics[0]["numRowsUpdated"]) == (
        300,
        1,
    )
    assert state_metrics[0]["customMetrics"]["rocksdbGetCount"] < 10
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    expected = run_duckdb_query(str(tmp_path / "data"), forecasts_sql.STREAM_MONITOR)
    assert_same_rows(stored(spark, out, "live_reports"), expected)


def test_single_symbol_batch_reads_one_model_bucket_and_picks_up_new_deployments(
    spark, tmp_path, out
):
    landing_dir = tmp_path / "data"
    models = [close_plus_bias_model(f"m{i}", f"S{i}") for i in range(3_200)]

    def score_batch(name: str, **tables: list[dict]) -> None:
        data_dir = append_landed_files(
            landing_dir,
            name,
            vendor_bars=[vendor_bar("S7", int(name), fetched=int(name))],
            **tables,
        )
        stream_df = stream_landed(
            spark, f"{data_dir}/vendor_bars.parquet", "vendor_bars"
        )
        fetches.start_scoring(stream_df, data_dir, out).awaitTermination()

    score_batch("1", saved_models=models)
    assert (
        count_rows_read(spark, tmp_path / "events", lambda: score_batch("2"))
        < len(models) / 10
    )
    # Corrupt the other buckets' files so that a batch fails if it opens them.
    for file in Path(out, "serving_models").rglob("part-*"):
        if "S7" not in pq.read_table(file)["symbol"].to_pylist():
            file.write_bytes(b"ruined")
    score_batch("3")
    score_batch("4", saved_models=[close_plus_bias_model("later", "S7")])
    log_rows = values(stored(spark, out, "streamed_log"), "model_name", "bar_date")
    assert log_rows == [
        ("later", day(4)),
        *(("m7", day(offset)) for offset in (1, 2, 3, 4)),
    ]
    assert not spark.catalog.listTables()


def test_backlog_is_processed_in_bounded_batches_in_arrival_order(spark, tmp_path, out):
    source_dir = tmp_path / "broker_bars.parquet"
    for month, name in enumerate("cab"):
        day_offsets = [*range(12 * month, 12 * month + 11), 12 * month - 1]
        append_landed_files(
            tmp_path,
            name,
            broker_bars=[
                broker_bar("A", n, 9.0 + n % 5, received_at=make_timestamp(month))
                for n in day_offsets
            ],
        )
        os.utime(source_dir / f"{name}.parquet", (month * 3_000_000 + 1,) * 2)
    query = indicators.start_indicators(
        stream_landed(spark, str(source_dir), "broker_bars", batch_bytes=1), out
    )
    query.awaitTermination()
    assert [progress["numInputRows"] for progress in query.recentProgress] == [12] * 3
    expected = run_duckdb_query(str(tmp_path), indicators_sql.STREAM_INDICATORS)
    assert_same_rows(stored(spark, out, "live_indicators"), expected)
