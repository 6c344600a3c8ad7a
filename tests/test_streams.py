"""Streaming jobs produce the same tables regardless of micro-batch boundaries, failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from closebell.sources.landed import stream_landed
from closebell.sources.tables import Table
from closebell.streaming import fetches, forecasts, indicators, indicators_sql, replay
from tests.comparison import assert_same_rows, run_duckdb_query, get_reference_sql
from tests.rows import (
    broker_bar,
    vendor_fetch_rows,
    make_table_df,
    make_timestamp,
    write_landed_tables,
    response,
    stored,
    values,
    vendor_bar,
)

STREAMS = {
    indicators.stream_indicators: (indicators, "start_indicators", "live_indicators"),
    fetches.stream_gated_publish: (fetches, "start_gated_publish", "published_bars"),
    fetches.stream_score_append: (fetches, "start_scoring", "streamed_log"),
    forecasts.stream_monitor: (forecasts, "start_monitor", "live_reports"),
    forecasts.stream_latest_predictions: (
        forecasts,
        "start_latest_predictions",
        "latest_predictions",
    ),
}


@pytest.fixture
def inbox(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("inbox"))


@pytest.mark.parametrize("job", STREAMS)
def test_output_is_exactly_once_after_failure_between_write_and_checkpoint(
    spark, awkward_dir, out, monkeypatch, job
):
    module, start_fn_name, table_name = STREAMS[job]
    original_start = getattr(module, start_fn_name)
    original_commit = Table._commit

    def commit_then_fail(table, df, kind):
        original_commit(table, df, kind)
        batch_id = len(
            list(Path(out, "checkpoints", table_name, "commits").glob("[0-9]*"))
        )
        if table.path == f"{out}/{table_name}" and batch_id not in failed_batch_ids:
            failed_batch_ids.add(batch_id)
            raise InterruptedError
        return table

    def start_with_failure_per_batch(*args, **kwargs):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                original_start(*args, **kwargs).awaitTermination()
        return original_start(*args, **kwargs)

    failed_batch_ids = set()
    monkeypatch.setattr(Table, "_commit", commit_then_fail)
    monkeypatch.setattr(module, start_fn_name, start_with_failure_per_batch)
    assert_same_rows(
        job(spark, awkward_dir, out, batches=2),
        run_duckdb_query(awkward_dir, get_reference_sql(job)),
    )
    assert (
        len(list(Path(out, "checkpoints", table_name, "commits").glob("[0-9]*"))) == 2
    )


def test_indicators_handle_stock_spanning_multiple_arrow_batches(spark, tmp_path):
    bars = [
        broker_bar(
            "A",
            day_offset,
            float(day_offset % 7 + delay),
            received_at=make_timestamp(day_offset + delay),
        )
        for delay in range(250, -1, -1)
        for day_offset in range(100)
    ]
    data_dir = write_landed_tables(tmp_path, broker_bars=bars + bars[-3:])
    result_df = indicators.stream_indicators(spark, data_dir, batches=1)
    assert_same_rows(
        result_df, run_duckdb_query(data_dir, indicators_sql.STREAM_INDICATORS)
    )


def test_published_bars_reflect_latest_valid_fetch(spark, inbox, out):
    stream_df = stream_landed(spark, inbox, "vendor_bars", "json")
    rejected_bars = [
        *vendor_fetch_rows("A", [4.0, 0.0], 3),
        vendor_bar("A", 0, fetched=4, day_text="soon"),
    ]
    late_bars = vendor_fetch_rows("A", [8.0], 1)
    for rows, expected_closes in [
        (vendor_fetch_rows("A", [1.0, 2.0], 2), [1.0, 2.0]),
        (rejected_bars + late_bars, [1.0, 2.0]),
        (vendor_fetch_rows("A", [3.0], 5), [3.0]),
    ]:
        make_table_df(spark, "vendor_bars", rows).write.json(inbox, mode="append")
        fetches.start_gated_publish(stream_df, out).awaitTermination()
        assert (
            values(stored(spark, out, "published_bars"), "close_px") == expected_closes
        )
    assert values(
        stored(spark, out, "fetch_verdicts").filter("not accepted"), "reason"
    ) == ["no_valid_day", "zero_price"]


def test_retries_and_late_responses_do_not_overwrite_latest_prediction(
    spark, inbox, out
):
    stream_df = stream_landed(spark, inbox, "model_responses")
    queries = [
        start_query(stream_df, out, "100 milliseconds")
        for start_query in (
            forecasts.start_latest_predictions,
            forecasts.start_response_quarantine,
        )
    ]
    later_responses = [
        response(2, 5, '{"Schluss_predictions": 2}'),
        response(3, 4, '{"Schluss_predictions": 3}'),
        response(4, 6, "{}"),
    ]
    try:
        for rows in ([response(1, 5, '{"Schluss_predictions": 1}')], later_responses):
            make_table_df(spark, "model_responses", rows).write.parquet(
                inbox, mode="append"
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(
        stored(spark, out, "latest_predictions"), "prediction", "responses"
    ) == [(1.0, 3)]
    assert values(
        spark.read.parquet(f"{out}/unusable_responses"), "response_id", "reason"
    ) == [(4, "no_prediction")]


def test_backfill_is_idempotent(spark, awkward_dir, out):
    first_df = forecasts.stream_latest_predictions(spark, awkward_dir, out, batches=2)
    assert_same_rows(
        forecasts.stream_latest_predictions(spark, awkward_dir, out, batches=1),
        first_df,
    )


def test_range_buckets_cover_all_rows_without_splitting_fetches(spark):
    bars_df = make_table_df(
        spark,
        "vendor_bars",
        [
            bar
            for fetched in range(6)
            for bar in vendor_fetch_rows("A", [1.0] * 10, fetched)
        ],
    )
    bucket_col = replay.assign_range_bucket(bars_df, "fetched_at", 3)
    buckets = [
        values(bars_df.filter(bucket_col == bucket_id), "fetched_at")
        for bucket_id in range(3)
    ]
    assert all(buckets)
    assert sum(buckets, []) == values(bars_df, "fetched_at")
    assert all(len(bucket) % 10 == 0 for bucket in buckets)
