"""Regularization tuning and error-triggered retraining for ridge models."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.learning.numerics import fit_ridge, to_matrix
from closebell.learning.per_stock import (
    FITTED_PHASES,
    MIN_EXAMPLES,
    Examples,
    apply_per_stock,
    filter_trainable_examples,
)
from closebell.operators.accuracy import ERROR_TOLERANCE
from closebell.operators.series import date_ordered_window
from closebell.sources.schemas import (
    BAR_KEY,
    MODEL_INPUTS_TYPE,
    MODEL_LAYERS_TYPE,
    PRICES,
)


def sweep_penalties(
    bars: DataFrame, features: Sequence[str], exponents: Sequence[int]
) -> DataFrame:
    """Fit a ridge model for each stock and penalty ``10 ** exponent``, and return its RMSE per phase.

    ``chosen`` flags each stock's model with the lowest validation RMSE. Ties go to the largest penalty.
    """

    def sweep_stock(stock: pa.Table) -> list[dict]:
        examples = Examples.from_arrow(stock, features)
        splits = {phase: examples.only(phase) for phase in FITTED_PHASES}
        penalties = (10.0**exponent for exponent in exponents)
        models = fit_ridge(
            features, splits["training"].values, splits["training"].labels, *penalties
        )
        return [
            {"penalty_exponent": exponent}
            | {
                f"{phase}_rmse": np.square(split.errors(model)).mean() ** 0.5
                for phase, split in splits.items()
            }
            for exponent, model in zip(exponents, models)
        ]

    schema = "penalty_exponent int, training_rmse double, validation_rmse double, test_rmse double"
    metrics = apply_per_stock(
        filter_trainable_examples(bars.filter("phase != 'holdout'"), features),
        sweep_stock,
        schema,
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round("validation_rmse", 6), F.desc("penalty_exponent")
    )
    return metrics.withColumn("chosen", F.row_number().over(rank_window) == 1)


def monitor_and_retrain(
    bars: DataFrame, cutoff: date, error_factor: float, penalty: float
) -> DataFrame:
    """Evaluate a ridge model on the four prices monthly after the cutoff, retraining it when its error degrades.

    A version is used until a month's MAE exceeds ``error_factor`` times its training MAE. The next version is trained
    on all data through that month. Returns one row per stock and model version; ``months`` lists the months it served.
    """

    def monitor_stock(stock: pa.Table) -> list[dict]:
        values = to_matrix(stock, PRICES)
        labels = stock["label"].to_numpy()
        dates = stock["bar_date"].to_numpy()
        n_seen = np.count_nonzero(dates <= np.datetime64(cutoff))
        versions, needs_fit = [], n_seen >= MIN_EXAMPLES
        while needs_fit:
            (model,) = fit_ridge(PRICES, values[:n_seen], labels[:n_seen], penalty)
            errors = np.abs(model.predict(values) - labels)
            training_mae = errors[:n_seen].mean()
            monthly_metrics = []
            needs_fit = False
            version = {
                "model_version": len(versions) + 1,
                "fitted_through": dates[n_seen - 1].item(),
            }
            for month, count in zip(
                *np.unique(dates[n_seen:].astype("datetime64[M]"), return_counts=True)
            ):
                mae = errors[n_seen : n_seen + count].mean()
                needs_fit = mae > error_factor * training_mae + ERROR_TOLERANCE
                monthly_metrics.append((month.item(), count, mae, needs_fit))
                n_seen += count
                if needs_fit:
                    break
            versions.append(
                version
                | model.as_row()
                | {"training_mae": training_mae, "months": monthly_metrics}
            )
        return versions

    labelled = bars.select(
        *BAR_KEY, *PRICES, F.lead("close_px").over(date_ordered_window()).alias("label")
    )
    schema = f"""model_version int, fitted_through date, inputs {MODEL_INPUTS_TYPE}, layers {MODEL_LAYERS_TYPE},
                 training_mae double,
                 months array<struct<month_start: date, n_rows: bigint, mae: double, retrained: boolean>>"""
    return apply_per_stock(labelled.dropna(), monitor_stock, schema)
