"""Train one model per stock. Spark distributes stocks across executors, and each fit uses one stock's daily rows."""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.learning.examples import SERIES_COLUMNS, feature_sql
from closebell.learning.numerics import DenseModel, fit_ridge, to_matrix, train_epochs
from closebell.learning.spec import ModelSpec
from closebell.operators.runs import COMBINED_OUTPUT
from closebell.sources.packed_weights import PACKED_WEIGHTS, pack_weights
from closebell.sources.schemas import (
    HISTORY_TYPE,
    MODEL_INPUTS_TYPE,
    MODEL_LAYERS_TYPE,
    PREDICTIONS_TYPE,
    arrow_schema,
)

MIN_EXAMPLES = 30
FITTED_PHASES = ("training", "validation", "test")


class Examples(NamedTuple):
    """One stock's examples as NumPy arrays."""

    values: np.ndarray
    labels: np.ndarray
    phases: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table, features: Sequence[str]) -> "Examples":
        return cls(
            to_matrix(table, features),
            table["label"].to_numpy(),
            table["phase"].to_numpy().astype(str),
        )

    def only(self, *phases: str) -> "Examples":
        mask = np.isin(self.phases, phases)
        return Examples(*(array[mask] for array in self))

    def errors(self, model: DenseModel) -> np.ndarray:
        return model.predict(self.values) - self.labels


def too_short(bars: DataFrame) -> DataFrame:
    """Return the series with too few examples to train on, with their example counts up to the cutoff."""
    counts = bars.groupBy("series", "symbol").agg(_example_count().alias("n_examples"))
    return counts.filter(F.col("n_examples") < MIN_EXAMPLES).withColumn(
        "reason", F.lit("too_few_rows")
    )


def filter_trainable_examples(
    bars: DataFrame, features: Sequence[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the examples of stocks with enough data, selecting only the columns needed for training."""
    examples = bars.filter("phase is not null").withColumn(
        "n", _example_count().over(Window.partitionBy(*keys))
    )
    feature_exprs = (f"{feature_sql(name)} as {name}" for name in features)
    return examples.filter(F.col("n") >= MIN_EXAMPLES).selectExpr(
        *keys, "bar_date", "phase", "label", *feature_exprs
    )


def apply_per_stock(
    bars: DataFrame,
    func: Callable[[pa.Table], list[dict]],
    schema: str,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Apply ``func`` to each stock's date-sorted bars and prepend the ``keys`` columns to each result row."""
    schema = "".join(f"{key} string, " for key in keys) + schema
    output_schema = arrow_schema(schema)

    def apply_to_group(table: pa.Table) -> pa.Table:
        key = {name: table[name][0].as_py() for name in keys}
        return pa.Table.from_pylist(
            [key | row for row in func(table.sort_by("bar_date"))], output_schema
        )

    return bars.groupBy(*keys).applyInArrow(apply_to_group, schema)


def fit_series(
    series: DataFrame,
    spec: ModelSpec,
    seed: int,
    keys: Sequence[str] = SERIES_COLUMNS,
    packed: bool = False,
) -> DataFrame:
    """Fit a model for each ``collect_series`` row that has enough examples, without a shuffle.

    Returns one row per series with the model, its per-epoch ``history``, the ``kept_epoch`` and ``predictions`` for all
    examples. A failed fit returns an ``error`` instead and does not affect other series. If ``packed`` is set, hidden
    layer weights are returned as ``packed_weights``, the format used by the model store.
    """
    packed = packed and bool(spec.hidden_sizes)
    schema = "".join(f"{key} string, " for key in keys)
    schema += f"""inputs {MODEL_INPUTS_TYPE}, layers {MODEL_LAYERS_TYPE}, history {HISTORY_TYPE}, kept_epoch int,
                  predictions {PREDICTIONS_TYPE}, error string"""
    schema += f", {PACKED_WEIGHTS} binary" if packed else ""
    output_schema = arrow_schema(schema)

    def try_fit(table: pa.Table, symbol: str) -> dict:
        try:
            with np.errstate(over="raise", invalid="raise", divide="raise"):
                return _fit_stock(table, symbol, spec, seed, packed)
        except (ArithmeticError, ValueError) as error:
            return {"error": f"{type(error).__name__}: {error}"}

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, bars in zip(batch.select(keys).to_pylist(), batch["days"]):
                table = pa.Table.from_struct_array(bars.values).sort_by("bar_date")
                yield pa.RecordBatch.from_pylist(
                    [key | try_fit(table, key["symbol"])], output_schema
                )

    inputs_sql = ", ".join(
        f"{feature_sql(name, 'bar')} as {name}" for name in spec.features
    )
    example_sql = f"struct(bar.bar_date, bar.phase, bar.label, {inputs_sql})"
    trainable_series = series.filter(
        f"size(filter(days, bar -> bar.phase in {FITTED_PHASES})) >= {MIN_EXAMPLES}"
    )
    examples = F.expr(
        f"transform(filter(days, bar -> bar.phase is not null), bar -> {example_sql}) as days"
    )
    return trainable_series.select(*keys, examples).mapInArrow(fit_partition, schema)


def _example_count() -> Column:
    return F.count_if(F.col("phase").isin(*FITTED_PHASES))


def _fit_stock(
    table: pa.Table, symbol: str, spec: ModelSpec, seed: int, packed: bool
) -> dict:
    examples = Examples.from_arrow(table, spec.features)
    non_holdout = examples.only(*FITTED_PHASES)
    if spec.hidden_sizes:
        # Seed by symbol so the fit is deterministic across tasks and retries.
        stock_seed = (seed, zlib.crc32(symbol.encode()))
        model, best_epoch, epoch_errors = _fit_network(
            non_holdout, spec, np.random.default_rng(stock_seed)
        )
    else:
        training = non_holdout.only("training")
        (model,) = fit_ridge(
            spec.features, training.values, training.labels, spec.penalty
        )
        best_epoch = 0
        epoch_errors = [non_holdout.errors(model)]
    predictions = model.predict(examples.values)
    if not np.isfinite(predictions).all():
        raise FloatingPointError("the model's output is not finite")
    columns = (
        table["bar_date"].cast(pa.int32()).to_numpy(),
        examples.phases,
        examples.labels,
        predictions,
    )
    row = model.as_row()
    if packed:
        row[PACKED_WEIGHTS] = pack_weights(
            [weights for weights, _ in model.layers[:-1]], stock_seed
        )
        for layer in row["layers"][:-1]:
            layer["weights"] = None
    return row | {
        "history": _history(np.array(epoch_errors), non_holdout.phases, spec.target),
        "kept_epoch": best_epoch,
        "predictions": list(zip(*(column.tolist() for column in columns))),
    }


def _fit_network(
    examples: Examples, spec: ModelSpec, rng: np.random.Generator
) -> tuple[DenseModel, int, list[np.ndarray]]:
    """Train with early stopping on validation loss. Return the best model, its epoch and the errors of every epoch.

    Each epoch's model is evaluated as it would be stored, so a loaded model reproduces its recorded loss exactly.
    """
    training = examples.only("training")
    scaler = DenseModel.scaled_to(spec.features, training.values)
    label_mean = training.labels.mean()
    label_stddev = training.labels.std()
    targets = ((training.labels - label_mean) / (label_stddev or 1)).astype(np.float32)
    eval_mask = examples.phases == (
        "validation" if "validation" in examples.phases else "training"
    )

    epoch_errors, best_loss = [], np.inf
    for epoch, layers in enumerate(
        train_epochs(
            scaler.scale(training.values).astype(np.float32), targets, spec, rng
        )
    ):
        *hidden, (weights, biases) = (
            (weights.astype(float), biases.astype(float)) for weights, biases in layers
        )
        # Labels were z-scored for training. Invert the scaling in the output layer so the model predicts prices.
        model = replace(
            scaler,
            layers=[
                *hidden,
                (weights * label_stddev, biases * label_stddev + label_mean),
            ],
        )
        epoch_errors.append(examples.errors(model))
        if (loss := np.square(epoch_errors[-1][eval_mask]).mean()) < best_loss:
            best_model = model
            best_epoch = epoch
            best_loss = loss
        if epoch - best_epoch >= spec.patience:
            break
    return best_model, best_epoch, epoch_errors


def _history(epoch_errors: np.ndarray, phases: np.ndarray, target: str) -> list[tuple]:
    """Build a run's metric history from an error matrix with one row per epoch."""
    entries = []
    for phase in FITTED_PHASES:
        errors = epoch_errors[:, phases == phase]
        if errors.size:
            loss = np.square(errors).mean(axis=1)
            entries += [
                (phase, COMBINED_OUTPUT, "loss", loss),
                (phase, target, "loss", loss),
                (phase, target, "root_mean_squared_error", np.sqrt(loss)),
                (phase, target, "mean_absolute_error", np.abs(errors).mean(axis=1)),
            ]
    return entries
