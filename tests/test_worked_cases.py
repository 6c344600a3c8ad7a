"""Edge-case tests for report jobs, using synthetic rows and hand-calculated expected results."""

import math
from hashlib import md5

import pytest

from closebell.cli import jobs
from tests.comparison import is_close
from tests.rows import (
    broker_bar,
    close_plus_bias_model,
    day,
    vendor_fetch_rows,
    make_timestamp,
    write_landed_tables,
    log_entry,
    vendor_bar,
)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and compares the named columns, ignoring row order."""

    def assert_job_output(
        job_name: str,
        columns: str,
        expected: list[tuple],
        where: str = "true",
        **tables: list[dict],
    ) -> None:
        result = (
            jobs()[job_name](spark, write_landed_tables(tmp_path / job_name, **tables))
            .filter(where)
            .select(*columns.split())
        )
        rows = [list(row.values()) for row in result.toArrow().to_pylist()]
        assert len(rows) == len(expected), rows
        for expected_row in expected:
            assert any(
                is_close(row, list(expected_row)) for row in rows
            ), f"{expected_row} is not among {rows}"

    return assert_job_output


def reading(
    series_name: str, day_offset: int, value: float, fetched: int = 100
) -> dict:
    return vendor_bar("A", day_offset, fetched=fetched) | {
        "series_name": series_name,
        "reading": value,
    }


def log_with_errors(
    errors: list[float], close: float = 100.0, first_id: int = 0, **log_key: str
) -> list[dict]:
    return [
        log_entry(first_id + n, n, close, close + error, **log_key)
        for n, error in enumerate([*errors, 0.0])
    ]


def position(account_id: int, symbol: str, qty: float) -> dict:
    return {"account_id": account_id, "symbol": symbol, "qty": qty}


def test_unified_bars_preserve_nulls_when_deduplicating_and_truncate_volumes(check):
    vendor = [
        vendor_bar("A", 0, 5.0, 1),
        vendor_bar("A", 0, None, 2, volume=-7.9),
        vendor_bar("A", 1, volume=2.0**63),
    ]
    broker = [
        broker_bar("A", 0, 3.0, received_at=make_timestamp(9)),
        broker_bar("A", 0, 4.0, bar_ts=make_timestamp(0, 6)),
    ] * 2
    expected = [
        ("vendor", day(0), None, -7, 2),
        ("vendor", day(1), 10.0, None, 1),
        ("broker", day(0), 4.0, 1000, 4),
    ]
    check(
        "unify_bar_feeds",
        "feed bar_date close_px volume deliveries",
        expected,
        vendor_bars=vendor,
        broker_bars=broker,
    )


def test_backfill_includes_empty_and_single_day_windows(check):
    bars = [broker_bar("A", offset) for offset in (0, 1000, 1000, 2002)]
    expected = [
        (1, day(0), day(1000), 3, 2),
        (2, day(1001), day(2001), 0, 0),
        (3, day(2002), day(2002), 1, 1),
    ]
    check(
        "backfill_windows",
        "window_no start_date end_date deliveries bar_days",
        expected,
        broker_bars=bars,
    )


def test_date_format_check_flags_null_padded_and_invalid_dates(check):
    bars = [
        vendor_bar("A", 0, day_text=text)
        for text in ("2024-02-29", "2023-02-29", " 2024-01-01", None)
    ]
    expected = [
        ("A", "bars", 4, 3, " 2024-01-01", True),
        ("B", "bars", 1, 1, None, True),
    ]
    expected.append(("A", "indicators", 1, 0, None, False))
    tables = {
        "vendor_bars": [*bars, vendor_bar("B", 0, day_text=None)],
        "vendor_indicators": [reading("RSI", 0, 1.0)],
    }
    check(
        "date_format_check",
        "symbol feed n_rows bad_rows first_bad_text warned",
        expected,
        **tables,
    )


def test_each_fetch_is_validated_using_its_latest_bar(check):
    bars = (
        vendor_fetch_rows("A", [0.0, 5000.0], 1)
        + vendor_fetch_rows("A", [9.0, 9.0, math.nan], 2)
        + vendor_fetch_rows("B", [0.99])
        + vendor_fetch_rows("C", [1.0], 3)
    )
    expected = [
        ("A", 2, 1, make_timestamp(1), day(1), "stale"),
        ("B", 1, 1, None, None, "never_published"),
        ("C", 1, 0, make_timestamp(3), day(0), "current"),
    ]
    columns = "symbol fetches rejected published_at published_through status"
    check("last_accepted_fetch", columns, expected, vendor_bars=bars)


def test_sufficiency_measures_lag_from_latest_bar_including_symbols_without_models(
    check,
):
    tables = {
        "saved_models": [
            close_plus_bias_model(name, symbol, serving=False)
            for name, symbol in zip("mnop", "AABC")
        ],
        "vendor_bars": vendor_fetch_rows("A", [None, None])
        + vendor_fetch_rows("B", [1.0])
        + vendor_fetch_rows("B", [2.0], 101)
        + [vendor_bar("D", 9)],
    }
    expected = [
        ("A", 2, 2, 8, "ok"),
        ("B", 1, 1, 9, "too_short"),
        ("C", 1, 0, None, "empty"),
    ]
    check(
        "series_sufficiency",
        "symbol models n_bars days_behind status",
        expected,
        **tables,
    )


def test_coverage_distinguishes_warm_up_gaps_and_orphan_readings(check):
    readings = [reading("RSI", offset, 1.0) for offset in (1, 2, 3, 9)] + [
        reading("RSI", 2, math.nan, 101)
    ]
    expected = [
        ("RSI", 2, 1, 2, 1, day(1)),
        *((name, 0, 5, 0, 0, None) for name in ("SMA", "EMA", "DEMA")),
    ]
    tables = {
        "vendor_bars": vendor_fetch_rows("A", [1.0] * 5),
        "vendor_indicators": readings,
    }
    check(
        "indicator_feed_coverage",
        "series_name covered warm_up gaps orphans first_covered",
        expected,
        **tables,
    )


def test_reconciliation_skips_zero_close_and_reports_earliest_max_gap_date(check):
    tables = {
        "vendor_bars": vendor_fetch_rows("A", [8.0, 0.0, 8.0, 8.0, 8.0]),
        "broker_bars": [
            broker_bar("A", offset, close)
            for offset, close in enumerate([1.0, 8.0, 10.0, 6.0, 8.0], 1)
        ],
    }
    columns = "both_days vendor_only broker_only compared mean_gap max_gap worst_date"
    check(
        "feed_reconciliation", columns, [(4, 1, 1, 3, 0.5 / 3, 0.25, day(3))], **tables
    )


def test_indicator_audit_starts_at_tenth_close(check):
    readings = [
        reading("SMA", 8, 1.0),
        reading("SMA", 9, 11.0),
        reading("SMA", 10, 11.1),
        reading("EMA", 10, 15.0),
    ]
    tables = {
        "vendor_bars": vendor_fetch_rows("A", [10.0] * 10 + [21.0]),
        "vendor_indicators": readings,
    }
    expected = [("SMA", 2, 0.05, 0.1), ("EMA", 1, 0.25, 0.25)]
    check(
        "vendor_indicator_audit",
        "series_name compared mean_gap max_gap",
        expected,
        **tables,
    )


def test_overview_accepts_missing_close_but_returns_null_sma(check):
    bars = [
        broker_bar(symbol, offset, 10.0 if offset else 999.0)
        for symbol in "AB"
        for offset in range(10)
    ]
    bars += [
        broker_bar("A", 10, 20.0, open_px=0.5),
        broker_bar("B", 10, close_px=math.nan),
    ]
    expected = [
        ("A", "11/01/2024", 11.0, "buy", False),
        ("B", "11/01/2024", None, "sell", True),
    ]
    check(
        "latest_stock_overview",
        "symbol report_day sma recommendation accepted",
        expected,
        broker_bars=bars,
    )


def test_valid_models_are_evaluated_on_every_non_empty_phase(check):
    tables = {
        "vendor_bars": vendor_fetch_rows("A", [1.0, 2.0, 4.0, 8.0, 16.0], first=-3),
        "saved_models": [
            close_plus_bias_model("m", "A", 2.0, serving=False),
            close_plus_bias_model("broken", "A", layers=[]),
        ],
    }
    expected = [
        ("training", 2, 0.5, 0.5**0.5, 1.5),
        ("test", 1, -2.0, 2.0, 4.0),
        ("holdout", 1, -6.0, 6.0, 8.0),
    ]
    check(
        "evaluate_saved_models",
        "phase n_rows mean_error rmse naive_mae",
        expected,
        **tables,
    )


def test_model_versions_ignore_team_case_and_include_malformed_models(check):
    models = [
        close_plus_bias_model("b", "A", team="RED", layers=None),
        close_plus_bias_model("a", "A"),
    ]
    models.append(close_plus_bias_model("z", "A", trained_at=make_timestamp(-1)))
    expected = [("z", 1, 2, 1, False), ("a", 1, 2, 2, False), ("b", 0, None, 3, True)]
    check(
        "model_store_catalog",
        "model_name n_layers n_parameters model_version is_latest",
        expected,
        saved_models=models,
    )


def test_histogram_puts_max_error_in_last_bin_and_constant_errors_in_first(check):
    log = log_with_errors([0.0, 1.9, 2.0, 18.0, 20.0]) + log_with_errors(
        [3.0, 3.0], first_id=10, symbol="B"
    )
    expected = [
        ("A", 0, 0.0, 2.0, 2),
        ("A", 1, 2.0, 2.0, 1),
        ("A", 9, 18.0, 2.0, 2),
        ("B", 0, 3.0, 0.0, 2),
    ]
    check(
        "error_histogram",
        "symbol bin_no bin_low bin_width pairs",
        expected,
        prediction_log=log,
    )


def test_error_tail_size_rounds_up_and_middle_mean_is_null_for_two_pairs(check):
    log = log_with_errors([float(n) for n in range(21)]) + log_with_errors(
        [0.0, 10.0], first_id=30, symbol="B"
    )
    expected = [
        (21, 1.0, 10.0, 19.0, 0.5, 10.0, 19.5),
        (2, 0.5, 5.0, 9.5, 0.0, None, 10.0),
    ]
    check(
        "error_tails",
        "pairs q05 q50 q95 low_mean middle_mean high_mean",
        expected,
        prediction_log=log,
    )


def test_leaderboard_breaks_ties_by_pair_count_then_team_name(check):
    teams = [
        ("b", 1.0, 100.0),
        ("a", 1.0000001, 100.0),
        ("z", 1.0, 100.0),
        ("Z", -1.0, 100.0),
        ("zero", 0.0, 0.0),
    ]
    log = [
        row
        for n, (team, e, close) in enumerate(teams)
        for row in log_with_errors([e], close, 2 * n, team=team)
    ]
    expected = [("z", 2, 2, 1), ("a", 1, 1, 2), ("b", 1, 1, 3)]
    check("team_leaderboard", "team logs pairs place", expected, prediction_log=log)


def test_confusion_matrix_uses_next_day_label_and_treats_flat_day_as_sell(check):
    days = [
        ("buy", 9.0),
        ("BUY", 11.0),
        (None, 10.0),
        ("buy", 11.0),
        ("buy", 11.0),
        ("hold", None),
    ]
    log = [
        log_entry(n, n, close, predicted_action=action, open_px=10.0)
        for n, (action, close) in enumerate(days)
    ]
    expected = [
        ("buy", "buy", 2, 0.5),
        ("other", "sell", 1, 0.25),
        ("buy", "sell", 1, 0.25),
    ]
    check(
        "action_confusion", "predicted actual pairs share", expected, prediction_log=log
    )


def test_summary_counts_nan_but_not_empty_string_as_missing(check):
    log = [
        log_entry(0, 0, 5.0),
        log_entry(1, 0, 5.0, math.nan),
        log_entry(2, 0, 5.0, 1.0),
    ]
    log.append(log_entry(3, 1, 5.0, 2.0, predicted_action=""))
    columns = "n_rows missing_cells duplicate_rows repeated_dates empty_columns constant_columns"
    check("log_dataset_summary", columns, [(4, 37, 1, 2, 8, 2)], prediction_log=log)


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(check):
    ohlcv = [
        (9.0, 9.0, 9.0, 9.0, 9.0),
        (1.0, 6.0, 0.1, 1.0, 1.0),
        (2.0, 4.0, 0.1, 0.0, None),
        (3.0, 2.0, 0.1, 1.0, None),
    ]
    columns = ("open_px", "high_px", "low_px", "close_px", "volume")
    log = [
        log_entry(n, n, **dict(zip(columns, row)))
        for n, row in enumerate([*ohlcv, (None, 0.0, 7.0, 0.0, 0.0)])
    ]
    expected = [
        ("high_px", 3, -1.0),
        ("low_px", 3, None),
        ("target", 3, 0.0),
        ("volume", 1, None),
    ]
    where = "column_a = 'open_px' and n_rows > 0"
    check(
        "column_correlations",
        "column_b n_rows pearson",
        expected,
        where,
        prediction_log=log,
    )


def test_category_drift_splits_rows_in_half_before_dropping_nulls(check):
    log = [
        log_entry(n, n, predicted_action=action)
        for n, action in enumerate(["hold", "buy", "buy", "x", "y", None])
    ]
    expected = [
        ("direction", 2, 3, 0.0, 0, False),
        ("predicted_action", 2, 2, 4.0, 1, True),
    ]
    check(
        "category_drift",
        "column_name n_baseline n_current chi_square dof drifted",
        expected,
        prediction_log=log,
    )


def test_target_drift_requires_baseline_and_current_values(check):
    log = [log_entry(n, n, float(n), 7.0 if n >= 4 else None) for n in range(9)]
    expected = [
        ("target", 4, 4, 2.5, 6.5, 1.0, True),
        ("prediction", 0, 4, None, 7.0, None, None),
    ]
    columns = "column_name n_baseline n_current baseline_mean current_mean ks drifted"
    check("target_drift", columns, expected, prediction_log=log)


def test_retraining_requires_mae_increase_above_tolerance_or_drift_in_half_of_features(
    check,
):
    log = log_with_errors([1.0, 2.0]) + log_with_errors(
        [1.0, 1.0000005], first_id=10, symbol="B"
    )
    log += [
        log_entry(20 + n, n, symbol="C", open_px=float(n), volume=1.0) for n in range(9)
    ]
    expected = [("A", 1.0, 2.0, True, 0, None), ("C", None, None, False, 2, 0.5)]
    columns = "symbol baseline_mae current_mae error_grew tested drift_share"
    check("retraining_candidates", columns, expected, prediction_log=log)


def test_as_of_join_limits_lookback_to_five_bars_and_accepts_zero_close(check):
    tables = {
        "broker_bars": [
            broker_bar("A", offset, None if offset else 0.0)
            for offset in (0, 1, 2, 3, 4, 8)
        ],
        "prediction_log": [log_entry(offset, offset) for offset in (-1, 0, 7, 8)],
    }
    expected = [(-1, None, None), (0, 0.0, 0), (7, 0.0, 7), (8, None, None)]
    check("close_as_of_log_dates", "entry_id price age_days", expected, **tables)


def test_account_reports_handle_tied_returns_short_positions_and_near_zero_prices(
    check,
):
    stocks = {
        "A": (8.0, 16.0),
        "B": (4.0, 8.0),
        "C": (200.0, 201.0),
        "D": (2.0**-22, 3 * 2.0**-23),
        "E": (0.0, 1.0),
    }
    tables = {
        "broker_bars": [
            broker_bar(symbol, 0, price) for symbol, (price, _) in stocks.items()
        ],
        "prediction_log": [
            log_entry(n, 0, None, stocks[symbol][1], symbol=symbol)
            for n, symbol in enumerate(stocks)
        ]
        + [log_entry(9, 0, symbol="UNKNOWN")],
        "broker_accounts": [
            {
                "account_id": 1,
                "team": "RED",
                "cash": 23.9,
                "equity": 5.0,
                "last_equity": 7.0,
            },
            {"account_id": 2, "team": "blue", "cash": math.nan},
        ],
        "broker_positions": [
            position(1, symbol, qty)
            for symbol, qty in zip("ABCE", [-1.0, 2.0, 0.5, 3.0])
        ]
        + [position(3, "C", 1.0)],
    }
    check(
        "unheld_buy_candidates",
        "symbol place expected_return shares",
        [("A", 1, 1.0, 2), ("D", 2, 0.5, 0)],
        **tables,
    )
    check(
        "dominated_holdings",
        "symbol expected_return best_symbol best_return",
        [("C", 0.005, "A", 1.0)],
        **tables,
    )
    quantities = [
        ("A", -1.0, False),
        ("B", 2.0, True),
        ("C", 0.5, True),
        ("D", 0.0, False),
        ("E", 3.0, True),
    ]
    check("position_lookup", "symbol qty held", quantities, **tables)
    valuations = [(1, 3, 1, 108.0, 131.9, -2.0), (2, 0, 0, 0.0, None, None)]
    check(
        "account_valuation",
        "account_id holdings unpriced holdings_value cash_if_sold day_change",
        valuations,
        **tables,
    )


def test_team_red_matches_every_prediction_file_by_substring(check):
    object_keys = [
        "predictions/old/Predictions_Alpha_m_BLUE.csv",
        "predictions/blue",
        "predictions/red_alpha",
        "data/x_red.csv",
    ]
    tables = {
        "csv_files": [{"object_key": key, "body": ""} for key in object_keys],
        "symbol_directory": [{"symbol": "A", "company": "Alpha"}],
    }
    expected = [("red", "Alpha", "A", False), ("blue", "Alpha", "A", True)]
    expected += [("blue", None, "UNKNOWN", False), ("red", "alpha", "UNKNOWN", False)]
    check("team_log_files", "team company symbol exact_match", expected, **tables)


def test_learning_curves_use_latest_upload_and_keep_first_duplicate_entry(check):
    history = [
        ("training", "y", "loss", [3.0, math.nan, 1.0]),
        ("training", "y", "loss", [9.0] * 5),
    ]
    history += [
        ("validation", "y", "loss", [4.0, 2.0]),
        ("test", "y", "loss", [9.0] * 5),
        ("training", None, "x", [1.0]),
    ]
    uploads = [
        {"upload_id": 2, "run_id": "r", "history": history},
        {"upload_id": 1, "run_id": "r", "history": history[1:]},
    ]
    expected = [(0, 3.0, 4.0, 1.0), (1, None, 2.0, None), (2, 1.0, None, None)]
    check(
        "learning_curves",
        "epoch training_value validation_value gap",
        expected,
        training_runs=uploads,
    )


def test_best_run_breaks_ties_by_latest_start_then_lowest_run_id(check):
    def make_upload(
        upload_id: int, run_id: str, start_offset: int, losses: list, **overrides
    ) -> dict:
        history = [
            ("validation", "combined", "loss", losses),
            ("test", "combined", "loss", [7.0, 8.0, 9.0]),
        ]
        run = {
            "team": "red",
            "company": "Alpha",
            "run_status": "FINISHED",
            "started_at": make_timestamp(start_offset),
        }
        return (
            run
            | {"upload_id": upload_id, "run_id": run_id, "history": history}
            | overrides
        )

    uploads = [
        make_upload(1, "a", 0, [1.0]),
        make_upload(2, "b", 1, [math.nan, 1.0, 1.0], team="RED"),
        make_upload(3, "c", 1, [1.0]),
    ]
    uploads += [
        make_upload(4, "d", 2, [0.5]),
        make_upload(5, "d", 2, [0.5], run_status="FAILED"),
        make_upload(6, "e", 2, [None]),
    ]
    columns = "team run_id runs best_epoch validation_loss test_loss"
    check(
        "best_run_per_stock",
        columns,
        [("red", "b", 3, 1, 1.0, 8.0)],
        training_runs=uploads,
    )


def test_snapshot_changes_treat_restored_file_as_added_and_empty_file_as_present(check):
    snapshots = [{"a": b"", "b": b"x"}, {"b": b"x"}, {"a": b"", "b": b""}]
    files = [
        {
            "workspace": "w",
            "snapshot_at": make_timestamp(offset),
            "file_path": path,
            "file_bytes": content,
        }
        for offset, snapshot in enumerate(snapshots)
        for path, content in snapshot.items()
    ]
    empty_md5 = md5(b"").hexdigest()
    non_empty_md5 = md5(b"x").hexdigest()
    expected = [
        (None, "a", "added", None, empty_md5),
        (None, "b", "added", None, non_empty_md5),
    ]
    expected += [
        (make_timestamp(0), "a", "removed", empty_md5, None),
        (make_timestamp(1), "a", "added", None, empty_md5),
    ]
    expected.append((make_timestamp(1), "b", "changed", non_empty_md5, empty_md5))
    check(
        "snapshot_changes",
        "previous_at file_path change_kind old_md5 new_md5",
        expected,
        snapshot_files=files,
    )


def make_fixed_price_forecast_tables() -> dict[str, list[dict]]:
    forecasts = {
        "A": 201.0,
        "B": 199.0,
        "C": 200.0,
        "D": 220.0,
        "E": 220.0,
        "F": 150.0,
        "G": 150.0,
        "UNKNOWN": 900.0,
    }
    log = [
        log_entry(n, 1, prediction=value, symbol=symbol)
        for n, (symbol, value) in enumerate(forecasts.items())
    ]
    log += [
        log_entry(20, 0, prediction=999.0),
        log_entry(21, 1, prediction=999.0, symbol="UNPRICED"),
    ]
    log += [
        log_entry(22, 0, prediction=999.0, symbol="H"),
        log_entry(23, 1, symbol="H", team="RED"),
    ]
    log += [log_entry(24, 1, prediction=200.5, team="Blue")]
    return {
        "prediction_log": log,
        "broker_bars": [broker_bar(symbol, 1, 200.0) for symbol in [*forecasts, "H"]],
    }


def test_only_gain_threshold_is_inclusive_and_zero_return_has_loss_sign_signal(check):
    expected = [
        ("red", "A", 0.005, "gain", "gain"),
        ("red", "B", -0.005, "neutral", "loss"),
    ]
    expected += [
        ("red", "C", 0.0, "neutral", "loss"),
        ("blue", "A", 0.0025, "neutral", "gain"),
    ]
    expected += [("red", symbol, 0.1, "gain", "gain") for symbol in "DE"]
    expected += [("red", symbol, -0.25, "loss", "loss") for symbol in "FG"]
    columns = "team symbol expected_return threshold_signal sign_signal"
    check(
        "expected_return_signals",
        columns,
        expected,
        **make_fixed_price_forecast_tables(),
    )


def test_best_and_worst_symbols_break_ties_alphabetically_and_are_null_for_neutral_team(
    check,
):
    expected = [
        ("red", 3, 2, "D", 0.1, "F", -0.25),
        ("blue", 0, 0, None, None, None, None),
    ]
    columns = "team gains losses best_symbol best_return worst_symbol worst_return"
    check(
        "best_and_worst_symbols",
        columns,
        expected,
        **make_fixed_price_forecast_tables(),
    )


def test_sma_and_ema_lag_linear_trend_by_four_and_a_half_days_and_dema_has_no_lag(
    check,
):
    expected = [
        (9.0, 0.0, 0.0, 0.0, 0.0, "sell", 10.0),
        (10.0, 0.0, 5.5, 5.5, 0.0, "sell", 11.0),
        (14.0, 0.0, 9.5, 9.5, 0.0, "sell", 15.0),
        (15.0, 100.0, 10.5, 10.5, 0.0, "sell", 16.0),
        (18.0, 100.0, 13.5, 13.5, 0.0, "sell", 19.0),
        (19.0, 100.0, 14.5, 14.5, 19.0, "buy", None),
    ]
    bars = [
        *vendor_fetch_rows("A", [float(close) for close in range(1, 19)]),
        vendor_bar("A", 18, 19.0, open_px=None),
    ]
    columns = "close_px rsi sma ema dema recommendation next_close"
    where = "close_px in (9, 10, 14, 15, 18, 19)"
    check("computed_production_features", columns, expected, where, vendor_bars=bars)


def test_numeric_profile_excludes_first_close_and_last_prediction(check):
    days = [
        (99.0, 7.0),
        (4.0, None),
        (1.0, math.inf),
        (math.nan, None),
        (4.0, None),
        (1.0, 99.0),
    ]
    expected = [
        ("target", 4, 1, 2, 1.0, 1.0, 4.0, 2.5, math.sqrt(3), 1.0, 2.5, 4.0),
        ("prediction", 1, 4, 1, 7.0, 7.0, 7.0, 7.0, None, 7.0, 7.0, 7.0),
        ("rsi", 0, 5, 0, *[None] * 8),
    ]
    check(
        "numeric_column_profile",
        "column_name n_values n_missing n_distinct most_common min_value max_value mean_value std_value q25 q50 q75",
        expected,
        "column_name in ('target', 'prediction', 'rsi')",
        prediction_log=[
            log_entry(n, n, *close_and_prediction)
            for n, close_and_prediction in enumerate(days)
        ],
    )


def test_category_profile_is_case_sensitive_and_counts_empty_string_as_value(check):
    days = [(9.0, "hold"), (2.0, "buy"), (2.0, "BUY"), (1.0, ""), (None, None)]
    log = [
        log_entry(n, n, close, open_px=1.0, predicted_action=action)
        for n, (close, action) in enumerate(days)
    ]
    expected = [
        ("bar_date", 4, 0, 4, "2024-01-02", 1, "2024-01-02", "2024-01-05"),
        ("direction", 4, 0, 2, "down", 2, "down", "up"),
        ("predicted_action", 3, 1, 3, "", 1, "", "buy"),
    ]
    columns = "column_name n_values n_missing n_distinct most_common most_common_rows min_value max_value"
    check("category_column_profile", columns, expected, prediction_log=log)
