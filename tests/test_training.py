"""Test fitted models against NumPy reference implementations and verify the metadata that training jobs write."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from closebell.learning import pooled
from closebell.learning.examples import CUTOFF, build_labeled_features
from closebell.learning.scoring import ALL_FEATURES, is_well_formed, score_histories
from closebell.learning.spec import DATE_PARTS, load_spec
from closebell.learning.store import ModelStore
from closebell.plans import datasets, training
from closebell.plans.common_sql import BROKER_BARS, DATE_WINDOW, EXAMPLES, FEATURES
from closebell.sources.landed import read_vendor_feeds
from closebell.sources.schemas import BAR_FEATURES, PRICES
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.rows import (
    vendor_fetch_rows,
    make_timestamp,
    write_landed_tables,
    stored,
    values,
)

JOIN_KEYS = ["symbol", "bar_date"]
DATE_SQL = """year(bar_date) AS year, month(bar_date) AS month, day(bar_date) AS day, isodow(bar_date) - 1 AS weekday,
              dayofyear(bar_date) AS day_of_year"""


def next_close_examples(data_dir: str, min_examples: int = 0) -> pd.DataFrame:
    sql = (
        f"WITH {EXAMPLES} SELECT *, {DATE_SQL} FROM examples WHERE n >= {min_examples}"
    )
    return run_duckdb_query(data_dir, sql).to_pandas()


def validate_and_join_examples(
    result, examples: pd.DataFrame, extra_keys: list[str]
) -> pd.DataFrame:
    """Join the result to the expected examples, asserting a non-empty, one-to-one match."""
    rows = (
        result.toArrow()
        .to_pandas()
        .merge(
            examples,
            on=JOIN_KEYS + extra_keys,
            how="outer",
            validate="1:1",
            indicator=True,
        )
    )
    assert len(rows) and (rows["_merge"] == "both").all()
    return rows


def rmse(rows: pd.DataFrame) -> float:
    return np.sqrt(np.mean((rows["prediction"] - rows["label"]) ** 2))


def least_squares_rmse(rows: pd.DataFrame, features) -> float:
    inputs = rows[list(features)].astype(float)
    varying = inputs.loc[:, inputs.nunique() > 1]
    design = np.column_stack(
        [np.ones(len(rows)), (varying - varying.mean()) / varying.std()]
    )
    return rmse(
        rows.assign(
            prediction=design @ np.linalg.lstsq(design, rows["label"], rcond=1e-11)[0]
        )
    )


def ridge_predictions(
    train_df: pd.DataFrame, eval_df: pd.DataFrame, features, penalty: float
) -> np.ndarray:
    varying = [name for name in features if train_df[name].nunique() > 1]
    x_train, x_eval = (
        ((df[varying] - train_df[varying].mean()) / train_df[varying].std()).to_numpy()
        for df in (train_df, eval_df)
    )
    gram = x_train.T @ x_train / len(train_df) + penalty * np.eye(len(varying))
    weights = np.linalg.solve(
        gram,
        x_train.T
        @ (train_df["label"] - train_df["label"].mean()).to_numpy()
        / len(train_df),
    )
    return x_eval @ weights + train_df["label"].mean()


def assert_near_least_squares(rows: pd.DataFrame, features) -> None:
    assert np.isfinite(rows["prediction"]).all()
    for _, symbol_df in rows[rows["phase"] == "training"].groupby("symbol"):
        assert rmse(symbol_df) <= least_squares_rmse(symbol_df, features) + 1e-6 * (
            1 + symbol_df["label"].std()
        )


def assert_stored_models_reproduce(
    result, spark, data_dir: str, out: str, spec_name: str
) -> None:
    models = (
        ModelStore(spark, f"{out}/models").read().where(is_well_formed(ALL_FEATURES))
    )
    bars = build_labeled_features(
        *read_vendor_feeds(spark, data_dir), load_spec(spec_name)
    ).where("phase is not null")
    assert_same_rows(
        score_histories(models, bars, ["bar_date", "phase", "label"]).select(
            *result.columns
        ),
        result,
    )


def test_training_job_fits_networks_and_persists_models_and_runs(
    spark, sample_dir, out
):
    result = training.training_job(
        spark, sample_dir, out, team="blue", started_at=make_timestamp(0)
    )
    rows = validate_and_join_examples(
        result, next_close_examples(sample_dir, 30), ["phase", "label"]
    )
    assert np.isfinite(rows["prediction"]).all()
    symbol_dfs = [
        df
        for _, df in rows[rows["phase"] == "training"].groupby("symbol")
        if df["label"].nunique() > 1
    ]
    assert np.median([rmse(df) / df["label"].std(ddof=0) for df in symbol_dfs]) < 0.7
    assert_stored_models_reproduce(result, spark, sample_dir, out, "next_close_network")

    runs = stored(spark, out, "runs").collect()
    assert sorted(run.symbol for run in runs) == sorted(rows["symbol"].unique())
    for run in runs:
        assert (
            run.model_name
            == f"trained_model_{run.stock}_regressor_blue_2024-01-01_19-00-00"
        )
        assert (run.run_status, run.config_file) == (
            "FINISHED",
            "next_close_network.json",
        )
        assert run.data_file == f"data_{run.stock}.csv"
        assert json.loads(run.config_json)["training"]["batch_size"] == 64
    layers = ModelStore(spark, f"{out}/models").load(runs[0].model_name)["layers"]
    assert [np.shape(layer["weights"]) for layer in layers] == [
        (256, 15),
        (256, 256),
        (128, 256),
        (1, 128),
    ]

    metrics = (
        stored(spark, out, "run_metrics")
        .where("output_name = 'combined'")
        .toArrow()
        .to_pandas()
    )
    assert set(metrics["phase"]) == {"training", "validation", "test"}
    for run in runs:
        curve = metrics[
            (metrics["phase"] == "validation") & (metrics["run_id"] == run.run_id)
        ]
        losses = curve.sort_values("epoch")["metric_value"].to_numpy()
        assert len(losses) == min(100, losses.argmin() + 6)
        assert run.kept_epoch == losses.argmin()
        validation_df = rows[
            (rows["phase"] == "validation") & (rows["symbol"] == run.symbol)
        ]
        assert rmse(validation_df) ** 2 == pytest.approx(losses.min(), rel=1e-9)


def test_network_training_has_no_leakage_from_test_or_holdout_rows(spark, tmp_path):
    closes = [20 + 5 * np.sin(i / 4) for i in range(70)]
    results = []
    for name, held_out_closes in [("true", closes[53:]), ("altered", [999.0] * 17)]:
        data_dir = write_landed_tables(
            tmp_path / name,
            vendor_bars=vendor_fetch_rows(
                "A", closes[:53] + held_out_closes, first=-60
            ),
        )
        results.append(
            training.training_job(spark, data_dir).where(
                "phase in ('training', 'validation')"
            )
        )
    assert results[0].count() == 51
    assert_same_rows(*results)


def test_failed_and_skipped_symbols_are_recorded_and_rerun_reuses_finished_models(
    spark, tmp_path, out
):
    rising_closes = [float(i) for i in range(1, 41)]
    bars = [
        bar
        for symbol in "ABCD"
        for bar in vendor_fetch_rows(symbol, rising_closes, first=-40)
    ]
    bars += vendor_fetch_rows(
        "OVERFLOW", [close * 1e306 for close in rising_closes], first=-40
    )
    bars += vendor_fetch_rows(
        "SHORT", rising_closes[:30], first=-40
    ) + vendor_fetch_rows("ONE", [1.0])
    data_dir = write_landed_tables(tmp_path / "data", vendor_bars=bars)

    first_result = training.training_job(spark, data_dir, out)
    assert_same_rows(training.training_job(spark, data_dir, out), first_result)
    finished = [(symbol, "FINISHED") for symbol in "ABCD"]
    assert values(stored(spark, out, "runs"), "symbol", "run_status") == [
        *finished,
        ("OVERFLOW", "FAILED"),
    ]
    assert values(stored(spark, out, "skipped_symbols"), "symbol", "n_examples") == [
        ("ONE", 0),
        ("SHORT", 29),
    ]
    raw_models_df = spark.read.parquet(f"{out}/models")
    assert values(raw_models_df, "symbol") == [*"ABCD", "OVERFLOW", "OVERFLOW"]


def test_linear_models_reach_least_squares_minimum(spark, data_dir, out):
    result = training.train_linear_per_symbol(spark, data_dir, out)
    rows = validate_and_join_examples(
        result, next_close_examples(data_dir, 30), ["phase", "label"]
    )
    assert_near_least_squares(rows, ALL_FEATURES)
    assert_stored_models_reproduce(result, spark, data_dir, out, "next_close_linear")
    stored_rmse = {
        (row.symbol, row.phase): row.rmse
        for row in stored(spark, out, "phase_metrics").collect()
    }
    assert stored_rmse == pytest.approx(
        {key: rmse(group) for key, group in rows.groupby(["symbol", "phase"])}
    )


def test_same_day_models_reach_least_squares_minimum(spark, data_dir, out):
    sql = f"""
        WITH {FEATURES}
        SELECT filled.* REPLACE (bars.close_px AS label), {DATE_SQL} FROM filled JOIN bars USING (symbol, bar_date)
        WHERE bar_date <= DATE '{CUTOFF}' AND bars.close_px IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY symbol) >= 30
    """
    result = training.train_same_day_close(spark, data_dir, out)
    rows = validate_and_join_examples(
        result, run_duckdb_query(data_dir, sql).to_pandas(), ["label"]
    )
    assert_near_least_squares(
        rows, ["open_px", "high_px", "low_px", "volume", "rsi", "ema", *DATE_PARTS]
    )
    assert_stored_models_reproduce(result, spark, data_dir, out, "same_day_close")
    assert result.join(
        datasets.seeded_random_split(spark, data_dir),
        [*JOIN_KEYS, "phase"],
        "left_anti",
    ).isEmpty()


def test_pooled_model_reaches_least_squares_minimum(spark, data_dir, out):
    result = training.train_linear_pooled(spark, data_dir, out)
    rows = validate_and_join_examples(
        result, next_close_examples(data_dir), ["phase", "label"]
    )
    train_df = rows[rows["phase"] == "training"]
    assert rmse(train_df) <= 1.0001 * least_squares_rmse(train_df, ALL_FEATURES)

    model = ModelStore(spark, f"{out}/models").load("pooled_linear")
    scaled = [
        (rows[i["feature"]] - i["center"]) / (i["spread"] or np.inf)
        for i in model["inputs"]
    ]
    reloaded_predictions = (
        np.column_stack(scaled) @ model["layers"][0]["weights"][0]
        + model["layers"][0]["biases"][0]
    )
    np.testing.assert_allclose(
        reloaded_predictions, rows["prediction"], rtol=1e-9, atol=1e-6
    )
    assert [i["center"] for i in model["inputs"]] == pytest.approx(
        [train_df[i["feature"]].mean() for i in model["inputs"]]
    )
    stored_rmse = dict(
        values(stored(spark, out, "pooled_linear_metrics"), "phase", "rmse")
    )
    assert stored_rmse == pytest.approx(
        {phase: rmse(group) for phase, group in rows.groupby("phase")}
    )


@pytest.mark.parametrize(
    "closes", [[5.0] * 9, [0.0] * 9, [1.0, 2.0, 3.0], [1.0, 2.0, 4.0, 8.0, 16.0]]
)
def test_pooled_model_fits_constant_and_small_datasets_exactly(spark, tmp_path, closes):
    result = training.train_linear_pooled(
        spark,
        write_landed_tables(
            tmp_path, vendor_bars=vendor_fetch_rows("A", closes, first=-20)
        ),
    )
    assert rmse(result.where("phase = 'training'").toArrow().to_pandas()) < 1e-6


def test_pooled_model_returns_empty_result_without_training_rows(spark, tmp_path):
    assert training.train_linear_pooled(
        spark,
        write_landed_tables(
            tmp_path, vendor_bars=vendor_fetch_rows("A", [1.0, 2.0, 3.0])
        ),
    ).isEmpty()


def log_loss(rows: pd.DataFrame, probability_col: str) -> float:
    return -np.log(
        np.where(
            rows["label"] == "buy", rows[probability_col], 1 - rows[probability_col]
        )
    ).mean()


def test_classifier_is_no_worse_than_conditional_buy_rate_baseline(
    spark, data_dir, out
):
    sql = f"""
        WITH {FEATURES}, days AS (SELECT symbol, bar_date, (close_px > open_px) IS TRUE AS up FROM bars)
        SELECT *, lead(CASE WHEN up THEN 'buy' ELSE 'sell' END) OVER ({DATE_WINDOW}) AS label
        FROM days QUALIFY label IS NOT NULL
    """
    result = training.train_action_classifier(spark, data_dir, out)
    rows = validate_and_join_examples(
        result, run_duckdb_query(data_dir, sql).to_pandas(), ["label"]
    )
    assert rows["buy_probability"].between(0, 1, inclusive="neither").all()
    assert (
        (rows["buy_probability"] >= 0.5) == (rows["predicted_action"] == "buy")
    ).all()
    train_df = rows[rows["phase"] == "training"]
    rows["baseline"] = rows["up"].map(
        (train_df["label"] == "buy").groupby(train_df["up"]).mean()
    )
    splits = dict(list(rows.groupby("phase")))
    assert (
        log_loss(splits["training"], "buy_probability")
        <= log_loss(splits["training"], "baseline") + 1e-6
    )
    if len(splits["test"]) > 400:
        assert (
            log_loss(splits["test"], "buy_probability")
            <= log_loss(splits["test"], "baseline") + 0.01
        )

    examples = pooled.action_examples(*read_vendor_feeds(spark, data_dir), CUTOFF)
    rescored_df = pooled.with_predicted_action(
        examples, ModelStore(spark, f"{out}/models").load("action_classifier")
    )
    assert_same_rows(rescored_df.select(*result.columns), result)
    stored_loss = dict(
        values(stored(spark, out, "action_classifier_metrics"), "phase", "log_loss")
    )
    assert stored_loss == pytest.approx(
        {phase: log_loss(split, "buy_probability") for phase, split in splits.items()}
    )


@pytest.mark.parametrize("closes", [[11.0], [9.0], [9.0, 11.0]])
def test_classifier_learns_deterministic_pattern(spark, tmp_path, closes):
    bars = [
        bar | {"open_px": 10.0}
        for bar in vendor_fetch_rows("A", closes * 20, first=-50)
    ]
    rows = (
        training.train_action_classifier(
            spark, write_landed_tables(tmp_path, vendor_bars=bars)
        )
        .toArrow()
        .to_pandas()
    )
    assert 0 < log_loss(rows, "buy_probability") < 1e-4


def test_ridge_penalty_sweep_matches_normal_equations(spark, data_dir):
    expected = {}
    for symbol, symbol_df in next_close_examples(data_dir, 30).groupby("symbol"):
        splits = [
            symbol_df[symbol_df["phase"] == phase]
            for phase in ("training", "validation", "test")
        ]
        errors = {
            k: [
                rmse(
                    split.assign(
                        prediction=ridge_predictions(
                            splits[0], split, BAR_FEATURES, 10.0**k
                        )
                    )
                )
                for split in splits
            ]
            for k in range(-4, 1)
        }
        best_exponent = min(errors, key=lambda k: (round(errors[k][1], 6), -k))
        expected |= {
            (symbol, k): pytest.approx(
                (*errors[k], k == best_exponent), rel=1e-7, abs=1e-9
            )
            for k in errors
        }
    assert {
        row[:2]: row[2:]
        for row in training.ridge_penalty_sweep(spark, data_dir).collect()
    } == expected


def test_retraining_matches_monthly_walk_forward_reference(spark, data_dir, out):
    sql = f"WITH {BROKER_BARS} SELECT *, lead(close_px) OVER ({DATE_WINDOW}) AS label FROM broker"
    examples = (
        run_duckdb_query(data_dir, sql).to_pandas().dropna(subset=[*PRICES, "label"])
    )
    examples["month"] = [date(day.year, day.month, 1) for day in examples["bar_date"]]

    def mae(train_df: pd.DataFrame, eval_df: pd.DataFrame) -> float:
        return np.abs(
            ridge_predictions(train_df, eval_df, PRICES, 0.001) - eval_df["label"]
        ).mean()

    expected, versions = {}, []
    for symbol, symbol_df in examples.groupby("symbol"):
        train_df, version = symbol_df[symbol_df["bar_date"] <= CUTOFF], 1
        if len(train_df) < 30:
            continue
        for month, month_df in symbol_df[symbol_df["bar_date"] > CUTOFF].groupby(
            "month"
        ):
            should_retrain = bool(
                mae(train_df, month_df) > 1.5 * mae(train_df, train_df) + 1e-6
            )
            expected_row = (
                version,
                len(month_df),
                mae(train_df, month_df),
                mae(train_df, train_df),
                should_retrain,
            )
            expected[symbol, month] = pytest.approx(expected_row, rel=1e-7, abs=1e-9)
            if should_retrain:
                train_df, version = symbol_df[symbol_df["month"] <= month], version + 1
        versions += [(symbol, i + 1) for i in range(version)]
    assert {
        row[:2]: row[2:]
        for row in training.retrain_on_error_threshold(spark, data_dir, out).collect()
    } == expected
    assert (
        values(
            stored(spark, out, "model_versions").where(is_well_formed()),
            "symbol",
            "model_version",
        )
        == versions
    )
