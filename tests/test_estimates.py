"""Tests for approximate aggregates and random splits against exact results."""

import numpy as np
import pytest

from closebell.plans import datasets, feed_checks, monitoring
from closebell.plans.common_sql import (
    BAR_VALUES,
    BROKER_BARS,
    CUTOFF,
    READINGS,
    VENDOR_BARS,
)
from closebell.plans.monitoring_sql import ALIGNED
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.rows import vendor_fetch_rows, write_landed_tables, values


def assert_quantiles(sample: np.ndarray, estimates: dict[float, float]) -> None:
    for probability, estimate in estimates.items():
        assert np.mean(sample < estimate) <= probability + 0.01
        assert np.mean(sample <= estimate) >= probability - 0.01


def test_approx_feed_profile_is_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {VENDOR_BARS}, {READINGS},
            cells AS (
                SELECT bar_date, unnest({list(BAR_VALUES)}) AS name, unnest([{", ".join(BAR_VALUES)}]) AS x
                FROM dated_bars
                UNION ALL
                SELECT bar_date, series_name, reading FROM dated_readings
                WHERE series_name IN ('RSI', 'SMA', 'EMA', 'DEMA'))
        SELECT year(bar_date) AS year, name, list(x) AS cells FROM cells GROUP BY ALL
    """
    exact_values = {
        (row["year"], row["name"]): np.array(row["cells"], float)
        for row in run_duckdb_query(data_dir, sql).to_pylist()
    }
    for row in feed_checks.approx_feed_profile(spark, data_dir).collect():
        column_values = exact_values.pop((row.bar_year, row.column_name))
        sample = column_values[~np.isnan(column_values)]
        assert (row.n_values, row.n_missing) == (
            len(sample),
            len(column_values) - len(sample),
        )
        assert (row.min_value, row.max_value) == (sample.min(), sample.max())
        assert abs(row.approx_distinct - len(set(sample))) <= 0.1 * len(set(sample)) + 2
        assert_quantiles(sample, {0.25: row.q25, 0.5: row.q50, 0.75: row.q75})
    assert not exact_values


def test_all_missing_column_has_empty_profile(spark, tmp_path):
    profile_df = feed_checks.approx_feed_profile(
        spark,
        write_landed_tables(
            tmp_path, vendor_bars=vendor_fetch_rows("A", [None, np.nan])
        ),
    )
    low_px_profile = profile_df.where("column_name = 'low_px'").first()
    assert tuple(low_px_profile) == (
        2024,
        "low_px",
        0,
        2,
        None,
        None,
        0,
        None,
        None,
        None,
    )


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {ALIGNED}
        SELECT symbol, list(100 * error / abs(target)) AS errors FROM pairs WHERE target != 0 GROUP BY symbol
    """
    errors_by_symbol = {
        row["symbol"]: np.array(row["errors"])
        for row in run_duckdb_query(data_dir, sql).to_pylist()
    }
    for row in monitoring.approx_error_quantiles(spark, data_dir).collect():
        sample = errors_by_symbol.pop(row.symbol)
        assert row.pairs == len(sample)
        assert_quantiles(sample, {0.05: row.q05, 0.5: row.q50, 0.95: row.q95})
    assert not errors_by_symbol


def test_approx_market_drift_is_close_to_exact_ks_statistic(spark, data_dir):
    sql = f"""
        WITH {BROKER_BARS},
            cells AS (
                SELECT CASE WHEN bar_date > {CUTOFF} THEN CAST(date_trunc('month', bar_date) AS DATE) END AS month,
                    unnest({[*BAR_VALUES, "diff"]}) AS name, unnest([{", ".join(BAR_VALUES)}, close_px - open_px]) AS x
                FROM broker)
        SELECT month, name, list(x ORDER BY x) AS sample FROM cells WHERE x IS NOT NULL GROUP BY ALL
    """
    exact_values = {
        (row["month"], row["name"]): np.array(row["sample"])
        for row in run_duckdb_query(data_dir, sql).to_pylist()
    }
    for row in monitoring.approx_market_drift(spark, data_dir).collect():
        samples = exact_values[None, row.column_name], exact_values.pop(
            (row.month_start, row.column_name)
        )
        baseline_cdf, current_cdf = (
            np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
            for sample in samples
        )
        assert (row.n_baseline, row.n_current) == tuple(map(len, samples))
        assert row.ks == pytest.approx(
            np.abs(baseline_cdf - current_cdf).max(), abs=0.005
        )
    assert all(month is None for month, _ in exact_values)


def test_random_split_has_expected_rows_and_proportions(spark, data_dir):
    split_df = datasets.seeded_random_split(spark, data_dir)
    sql = f"""
        WITH {VENDOR_BARS}
        SELECT symbol, bar_date, close_px FROM bars WHERE bar_date <= {CUTOFF} AND close_px IS NOT NULL
    """
    assert_same_rows(split_df.drop("phase"), run_duckdb_query(data_dir, sql))
    split_pdf = (
        split_df.selectExpr("*", "year(bar_date) as year", "0 as everything")
        .toArrow()
        .to_pandas()
    )
    for group_col in ("everything", "symbol", "year"):
        for _, phases in split_pdf.groupby(group_col)["phase"]:
            for phase, probability in {
                "training": 0.7,
                "validation": 0.1,
                "test": 0.2,
            }.items():
                expected = len(phases) * probability
                assert (
                    abs((phases == phase).sum() - expected)
                    <= 5 * np.sqrt(expected * (1 - probability)) + 3
                )


def test_split_assignment_depends_only_on_seed_symbol_and_date(spark, tmp_path):
    single_symbol_dir = write_landed_tables(
        tmp_path / "alone", vendor_bars=vendor_fetch_rows("A", [1.0] * 50, first=-50)
    )
    multi_symbol_dir = write_landed_tables(
        tmp_path / "crowd",
        vendor_bars=vendor_fetch_rows("B", [1.0] * 9, first=-9)
        + vendor_fetch_rows("A", [2.0] * 50, first=-50)[::-1] * 2,
    )

    def get_assignments(data_dir: str, seed: int) -> list:
        return values(
            datasets.seeded_random_split(spark, data_dir, seed=seed).where(
                "symbol = 'A'"
            ),
            "bar_date",
            "phase",
        )

    assert (
        get_assignments(single_symbol_dir, 42)
        == get_assignments(multi_symbol_dir, 42)
        != get_assignments(single_symbol_dir, 43)
    )
