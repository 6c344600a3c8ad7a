"""End-to-end tests for the daily jobs and their logs and reports, including reruns and restarts."""

import hashlib
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebell.plans import daily, monitoring, serving, trading, training
from closebell.sources.commits import list_live_commits
from closebell.sources.folders import get_folder_size
from closebell.sources.prediction_log import open_log
from closebell.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.reads import count_bytes_shuffled
from tests.rows import (
    arrow_table,
    broker_bar,
    close_plus_bias_model,
    day,
    vendor_fetch_rows,
    make_timestamp,
    write_landed_tables,
    log_entry,
    response,
    stored,
    values,
)


@pytest.fixture
def evening(spark, tmp_path) -> str:
    """Write evening run inputs: stock A's log ends the previous day, B has a model but no log, C fails validation."""
    return write_landed_tables(
        tmp_path / "data",
        vendor_bars=vendor_fetch_rows("A", [100.0, 102.0])
        + vendor_fetch_rows("B", [50.0, 50.0])
        + vendor_fetch_rows("C", [9.0, 0.0]),
        saved_models=[
            close_plus_bias_model("m", "A", 8.0),
            close_plus_bias_model("n", "B", -5.0),
            close_plus_bias_model("o", "C"),
        ],
        prediction_log=[
            log_entry(1, 0, 100.0, 99.0),
            log_entry(2, 1, team="blue", predicted_action="buy"),
        ],
        broker_bars=[broker_bar("A", 1, 100.0), broker_bar("B", 1, 50.0)],
        broker_accounts=[
            {
                "account_id": 1,
                "team": "RED",
                "prediction_type": "regression",
                "cash": 150.0,
            },
            {
                "account_id": 2,
                "team": "blue",
                "prediction_type": "classification",
                "cash": 150.0,
            },
        ],
        broker_positions=[{"account_id": 1, "symbol": "B", "qty": 3.0}],
    )


def assert_evening_run_recorded(spark, out: str) -> None:
    appended_df = stored(spark, out, "prediction_log").filter("entry_id is null")
    log_rows = values(appended_df, "model_name", "bar_date", "volume", "prediction")
    assert log_rows == [("m", day(1), 1000, 110), ("n", day(1), 1000, 45)]
    assert values(stored(spark, out, "reports"), "model_name", "pairs", "mae") == [
        ("m", 1, 3.0)
    ]


def test_daily_job_appends_once_and_versions_outputs_in_manifest(spark, evening, out):
    for run_at, expect_appended in [
        (make_timestamp(1), True),
        (make_timestamp(2), False),
    ]:
        result_df = daily.daily_production_job(spark, evening, out, run_at=run_at)
        assert values(result_df, "model_name", "appended", "pairs", "mse") == [
            ("m", expect_appended, 1, 9.0),
            ("n", expect_appended, 0, None),
        ]
        assert_evening_run_recorded(spark, out)

    files = stored(spark, out, "manifest").filter("kind = 'file'").toArrow().to_pylist()
    assert {file["snapshot_at"] for file in files} == {
        make_timestamp(1),
        make_timestamp(2),
    }
    assert {file["entry_path"].partition("/")[0] for file in files} >= {
        "features",
        "prediction_log",
        "reports",
    }
    for file in files:
        content = Path(out, file["entry_path"]).read_bytes()
        assert (file["md5"], file["size_bytes"]) == (
            hashlib.md5(content).hexdigest(),
            len(content),
        )


def test_monitoring_and_trading_read_stored_prediction_log(spark, evening, out):
    daily.daily_production_job(spark, evening, out)
    assert values(monitoring.error_series(spark, out), "bar_date", "error") == [
        (day(1), -3.0)
    ]
    orders_df = trading.trade_job(
        spark, evening, prediction_types=("regression",), log_dir=out
    )
    assert values(orders_df, "seq", "side", "symbol") == [
        (1, "sell", "B"),
        (2, "buy", "A"),
    ]


def test_pipeline_recovers_from_interruption_at_each_stage(
    spark, evening, out, monkeypatch
):
    original_commit = Table._commit
    for stage in ("features", "scores", "reports", "manifest"):

        def commit_or_interrupt(table, df, kind, stage=stage):
            if table.path == f"{out}/{stage}":
                raise InterruptedError(stage)
            return original_commit(table, df, kind)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_commit", commit_or_interrupt)
            daily.feeds_to_orders_job(spark, evening, out, run_at=make_timestamp(1))

    orders_df = daily.feeds_to_orders_job(spark, evening, out, run_at=make_timestamp(1))
    assert values(orders_df, *orders_df.columns) == [
        (1, 1, "B", "sell", 3.0),
        (1, 2, "A", "buy", 3.0),
        (2, 1, "A", "buy", 1.0),
    ]
    assert_evening_run_recorded(spark, out)
    assert values(
        daily.daily_production_job(spark, evening, out, run_at=make_timestamp(1)),
        "appended",
    ) == [True, True]
    manifest_paths = values(
        stored(spark, out, "manifest").filter("kind = 'file'"), "entry_path"
    )
    for table_name in (
        "features",
        "newest_features",
        "scores",
        "prediction_log",
        "reports",
    ):
        for original_commit in list_live_commits(spark, f"{out}/{table_name}"):
            for file in Path(original_commit.removeprefix("file:")).glob("part-*"):
                assert manifest_paths.count(str(file.relative_to(out))) == 1


def test_skips_already_ingested_log_files(spark, tmp_path, out):
    landing_dir = tmp_path / "prediction_log.parquet"
    landing_dir.mkdir()

    def write_log_file(name: str, entry_id: int, mtime: int) -> None:
        pq.write_table(
            arrow_table("prediction_log", [log_entry(entry_id, 0)]), landing_dir / name
        )
        os.utime(landing_dir / name, (mtime, mtime))

    write_log_file("first", 1, 2_000)
    open_log(spark, out, str(tmp_path))
    # The name, size and mtime are unchanged, so the new entry would only appear if the file were read again.
    write_log_file("first", 7, 2_000)
    write_log_file("second", 2, 3_000)
    assert values(open_log(spark, out, str(tmp_path)).read(), "entry_id") == [1, 2]
    write_log_file("first", 1, 2_000)
    write_log_file("held up", 3, 1_000)
    assert values(open_log(spark, out, str(tmp_path)).read(), "entry_id") == [1, 2, 3]


def test_cold_start_predicts_on_first_run_and_reports_on_second(spark, tmp_path, out):
    closes = [100.0 + i for i in range(61)]
    other_bars = vendor_fetch_rows("YOUNG", [5.0, 6.0]) + vendor_fetch_rows(
        "ZERO", [5.0, 0.0]
    )
    first_run_df = daily.cold_start_job(
        spark,
        write_landed_tables(
            tmp_path / "1",
            vendor_bars=vendor_fetch_rows("A", closes[:60], first=-58) + other_bars,
        ),
        out,
        "next_close_ridge",
    )
    assert values(first_run_df, "symbol", "status") == [
        ("A", "predicted"),
        ("YOUNG", "no_model"),
        ("ZERO", "rejected"),
    ]
    assert stored(spark, out, "reports").isEmpty()

    next_day_dir = write_landed_tables(
        tmp_path / "2", vendor_bars=vendor_fetch_rows("A", closes, 101, first=-58)
    )
    second_run_df = daily.cold_start_job(spark, next_day_dir, out, "next_close_ridge")
    before = first_run_df.filter("symbol = 'A'").first()
    after = second_run_df.first()
    assert before.prediction == pytest.approx(160, abs=0.5)
    assert (after.status, after.model_name, after.pairs) == (
        "reported",
        before.model_name,
        1,
    )
    assert after.mae == pytest.approx(abs(before.prediction - 160))


def test_cold_start_trains_network_only_for_accepted_stocks(spark, tmp_path, out):
    closes = [100.0 + i for i in range(50)]
    bars = vendor_fetch_rows("A", closes, first=-50) + vendor_fetch_rows(
        "ZERO", [*closes, 0.0], first=-50
    )
    result_df = daily.cold_start_job(
        spark, write_landed_tables(tmp_path / "data", vendor_bars=bars), out
    )
    assert values(result_df, "symbol", "status") == [
        ("A", "predicted"),
        ("ZERO", "rejected"),
    ]
    (model,) = (
        stored(spark, out, "models")
        .selectExpr("symbol", "serving", "size(layers)")
        .collect()
    )
    assert model == ("A", True, 4)


def test_cold_start_writes_weights_once_without_shuffling_them(spark, tmp_path, out):
    session = spark.newSession()
    half_model_bytes = 200_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=vendor_fetch_rows("A", [100.0 + i for i in range(50)], first=-50),
    )
    shuffle_bytes = count_bytes_shuffled(
        session,
        tmp_path / "events",
        lambda: daily.cold_start_job(session, data_dir, out),
    )
    commit_sizes = [
        get_folder_size(spark, commit)
        for commit in list_live_commits(spark, f"{out}/models")
    ]
    assert (
        shuffle_bytes < half_model_bytes
        and sum(size > half_model_bytes for size in commit_sizes) == 1
    )
    assert values(stored(spark, out, "scores"), "symbol") == ["A"]


def test_pooled_classifier_and_per_stock_model_both_generate_orders(
    spark, tmp_path, out
):
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=[
            bar | {"open_px": 9.0}
            for bar in vendor_fetch_rows("A", [10.0] * 45, first=-40)
        ],
        saved_models=[close_plus_bias_model("trained_model_A", "A", 5.0)],
        broker_bars=[broker_bar("A", 4)],
        broker_accounts=[
            {
                "account_id": 1,
                "team": "red",
                "prediction_type": "regression",
                "cash": 20.0,
            },
            {
                "account_id": 2,
                "team": daily.ACTION_TEAM,
                "prediction_type": "classification",
                "cash": 30.0,
            },
        ],
    )
    daily.pooled_forecast_job(spark, data_dir, out)
    orders_df = daily.feeds_to_orders_job(spark, data_dir, out)
    assert values(orders_df, "account_id", "side", "qty") == [
        (1, "buy", 2.0),
        (2, "buy", 3.0),
    ]
    assert (
        stored(spark, out, "prediction_log")
        .filter("isnull(prediction) = isnull(predicted_action)")
        .isEmpty()
    )


def test_pooled_forecasts_match_later_training_predictions_for_same_bars(
    spark, tmp_path, out
):
    def make_history(num_days: int) -> list[dict]:
        closes = [10.0 + i % 3 for i in range(num_days)]
        bars = (
            vendor_fetch_rows("A", closes, first=-40)
            + vendor_fetch_rows("YOUNG", closes[44:], first=4)
            + vendor_fetch_rows("DEAR", [6000.0])
        )
        return [bar | {"open_px": 10.5} for bar in bars]

    today_dir = write_landed_tables(tmp_path / "1", vendor_bars=make_history(45))
    tomorrow_dir = write_landed_tables(tmp_path / "2", vendor_bars=make_history(46))
    daily.pooled_forecast_job(spark, today_dir, out)
    forecasts_df = daily.pooled_forecast_job(spark, today_dir, out).drop("close_px")
    log_rows = values(
        stored(spark, out, "prediction_log"), "team", "symbol", "bar_date"
    )
    assert log_rows == [
        (team, symbol, day(4))
        for team in (daily.ACTION_TEAM, "red")
        for symbol in ("A", "YOUNG")
    ]
    assert spark.read.parquet(f"{out}/models").count() == 2

    prices_df = training.train_linear_pooled(spark, tomorrow_dir)
    actions_df = training.train_action_classifier(spark, tomorrow_dir)
    expected_df = prices_df.join(actions_df, ["symbol", "bar_date"]).filter(
        f"bar_date = '{day(4)}'"
    )
    assert_same_rows(forecasts_df, expected_df.select(*forecasts_df.columns))


def test_response_body_must_be_exactly_one_json_object(spark, tmp_path):
    # All response bodies, including the malformed ones, are synthetic.
    status_by_body = {
        '{"Schluss_predictions": 5, "meta": {"x":1,"x":2}}': "number",
        '{"Schluss_predictions": 5, "end of text": [1]}': "number",
        '{"Schluss_predictions": 5},"end of text"] junk': "bad_body",
        '{"Schluss_predictions": 5},{"end of text":""}] junk': "bad_body",
        '{"Schluss_predictions": 5}]': "bad_body",
        '{"Schluss_predictions": 5, "meta": {"x": NaN}}': "bad_body",
        '{"Schluss_predictions": 5, "meta": [1,]}': "bad_body",
    }
    data_dir = write_landed_tables(
        tmp_path,
        model_responses=[response(i, 0, body) for i, body in enumerate(status_by_body)],
    )
    actual = values(
        serving.attach_model_responses(spark, data_dir), "response_id", "status"
    )
    assert actual == list(enumerate(status_by_body.values()))


def test_appends_responses_idempotently_for_unlogged_days_only(spark, tmp_path, out):
    # All responses, including the malformed one, are synthetic.
    responses = [
        response(1, 0, '{"Schluss_predictions": 1}'),
        response(2, 1, "<html>"),
        response(3, 1, '{"Schluss_predictions": 3, "Schluss": 20.5}'),
        response(4, 1, '{"Schluss_predictions": 4}'),
        response(5, 9, '{"Schluss_predictions": "hold"}', model_name="new"),
    ]
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=vendor_fetch_rows("A", [10.0, 20.0]),
        prediction_log=[log_entry(1, 0, 10.0, 11.0)],
        model_responses=responses,
    )
    for _ in range(2):
        summary_df = serving.append_prediction_log(spark, data_dir, out)
        assert values(summary_df, "model_name", "days_before", "days_added") == [
            ("m", 1, 1),
            ("new", 0, 1),
        ]
        assert values(
            stored(spark, out, "prediction_log"),
            "bar_date",
            "open_px",
            "close_px",
            "prediction",
        ) == [
            (day(0), None, 10.0, 11.0),
            (day(1), 20.0, 20.5, 3.0),
            (day(9), None, None, None),
        ]
        assert values(
            stored(spark, out, "quarantined_responses"), "response_id", "reason"
        ) == [(2, "bad_body")]


def test_monitoring_upserts_reports_only_for_input_logs(spark, tmp_path, out):
    example_entries = [
        log_entry(n, n, close, forecast)
        for n, (close, forecast) in enumerate(
            [(100, 101), (102, 103), (101, 103), (105, 106)]
        )
    ]
    other_entries = [
        log_entry(7, 0, model_name="kept"),
        log_entry(8, 1, model_name="kept"),
        log_entry(9, 0, model_name="one day"),
    ]
    monitoring.monitoring_report_job(
        spark,
        write_landed_tables(
            tmp_path / "1", prediction_log=example_entries[:2] + other_entries
        ),
        out,
    )
    monitoring.monitoring_report_job(
        spark,
        write_landed_tables(
            tmp_path / "2",
            prediction_log=[*example_entries, example_entries[3] | {"entry_id": 5}],
        ),
        out,
    )

    unchanged_report, report = (
        stored(spark, out, "reports").orderBy("model_name").collect()
    )
    assert (
        unchanged_report.model_name,
        unchanged_report.aligned_rows,
        unchanged_report.pairs,
    ) == ("kept", 1, 0)
    metrics = (
        report.mean_error,
        report.mae,
        report.mse,
        report.rmse,
        report.mape,
        report.r2,
    )
    assert metrics == pytest.approx(
        (-0.333333, 1.666667, 3, 1.732051, 1.621784, -0.038462), abs=1e-6
    )
    assert tuple(report.summary) == (3, 27, 1, 9, 1, day(1), day(3))
    profiles = {
        column.column_name: column
        for column in report.numeric_columns + report.category_columns
    }
    assert (profiles["target"].q50, profiles["prediction"].most_common) == (102, 103)
    assert profiles["direction"].most_common == "down"


def test_drift_share_counts_only_testable_columns(spark, tmp_path, out):
    entries = [log_entry(n, n, open_px=float(n), volume=1.0) for n in range(41)]
    monitoring.data_drift(
        spark, write_landed_tables(tmp_path / "data", prediction_log=entries), out
    )
    assert values(
        stored(spark, out, "drift_shares"), "tested", "drifted", "drift_share"
    ) == [(2, 1, 0.5)]
