"""MLlib pipelines built from specs match the training jobs after a save and reload, and support MLlib tuning."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator

from closebell.learning import pipelines
from closebell.learning.examples import build_labeled_features
from closebell.learning.numerics import fit_ridge
from closebell.learning.spec import load_spec, parse_spec
from closebell.plans import training
from closebell.sources.landed import read_vendor_feeds
from closebell.sources.schemas import BAR_VALUES, INDICATORS
from tests.comparison import assert_same_rows
from tests.rows import day, vendor_fetch_rows, write_landed_tables, stored, values

SINE_CLOSES = [20 + 5 * math.sin(i / 4) for i in range(60)]


def test_reloaded_pooled_pipeline_matches_job_predictions(spark, sample_dir, out):
    expected_df = training.train_linear_pooled(spark, sample_dir, out)
    store = pipelines.PipelineStore(spark, f"{out}/pipelines")
    reloaded_model = PipelineModel.load(store.folder("pooled_linear"))
    bars_df = build_labeled_features(
        *read_vendor_feeds(spark, sample_dir), load_spec("next_close_linear")
    )
    with_nulls_df = (
        bars_df.filter("phase is not null")
        .drop("diff")
        .replace(0.0, None, [*BAR_VALUES, *INDICATORS])
    )
    assert_same_rows(
        reloaded_model.transform(with_nulls_df).select(*expected_df.columns),
        expected_df,
    )
    with pytest.raises(LookupError, match="no pipeline named 'other'"):
        store.load("other")


def test_saved_network_pipeline_matches_training_job_and_is_reused_by_later_runs(
    spark, tmp_path, out
):
    bars = (
        vendor_fetch_rows("A", SINE_CLOSES, first=-55)
        + vendor_fetch_rows("B", SINE_CLOSES[::-1], first=-55)
        + vendor_fetch_rows("YOUNG", [5.0, 6.0])
    )
    monday_dir = write_landed_tables(tmp_path / "monday", vendor_bars=bars)
    first_df = training.pipeline_forecast_job(
        spark, monday_dir, out, spec="next_close_network"
    )
    assert_same_rows(
        first_df.filter("symbol != 'YOUNG' and phase is not null"),
        training.training_job(spark, monday_dir),
    )
    assert values(first_df.filter("prediction is null"), "symbol") == ["YOUNG"] * 2
    assert values(stored(spark, out, "pipeline_metrics"), "phase") == [
        "holdout",
        "test",
        "training",
        "validation",
    ]

    second_df = training.pipeline_forecast_job(
        spark, write_landed_tables(tmp_path / "tuesday", vendor_bars=bars[58:60]), out
    )
    latest_bar_filter = f"symbol = 'A' and bar_date = '{day(4)}'"
    assert_same_rows(
        second_df.filter(latest_bar_filter), first_df.filter(latest_bar_filter)
    )


def test_regularization_is_tunable_with_mllib_param_maps(spark):
    rng = np.random.default_rng(0)
    inputs = rng.normal(50, 10, (200, 2))
    labels = inputs @ [2.0, -1.0] + rng.normal(size=200)
    df = spark.createDataFrame(
        np.column_stack([inputs, labels]).tolist(),
        "sma double, rsi double, label double",
    )
    null_columns = (f"double(null) as {name}" for name in (*BAR_VALUES, "ema", "dema"))
    examples_df = df.selectExpr("*", *null_columns, "'training' as phase").coalesce(1)
    features = {
        "input_features": [{"name": "sma"}, {"name": "rsi"}],
        "output_features": [{"name": "next_close"}],
    }
    pipeline = pipelines.pooled_pipeline(
        parse_spec({"model": {"type": "linear"}} | features, "two inputs")
    )

    ols_model, ridge_model = pipeline.fit(
        examples_df,
        [{pipeline.getStages()[-1].regParam: penalty} for penalty in (0.0, 0.5)],
    )
    (reference_model,) = fit_ridge(["sma", "rsi"], inputs, labels, 0.5)
    predictions = ridge_model.transform(examples_df).select("prediction").toArrow()[0]
    np.testing.assert_allclose(predictions, reference_model.predict(inputs), atol=0.1)
    rmse_values = [
        RegressionEvaluator().evaluate(model.transform(examples_df))
        for model in (ols_model, ridge_model)
    ]
    assert rmse_values[0] < 1.1 < rmse_values[1]
    with pytest.raises(ValueError, match="no training rows"):
        pipeline.fit(examples_df.filter("false"))
    with pytest.raises(ValueError, match="fitted per stock"):
        pipelines.pooled_pipeline(load_spec("next_close_network"))
