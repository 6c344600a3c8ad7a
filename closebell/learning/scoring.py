"""Score feature rows with stored models.

A model is a row with ``inputs`` (feature, center, spread) and dense ``layers`` (weights, biases). Each input is
standardized to ``(value - center) / spread``, or 0 if ``spread`` is 0, and ReLU follows every layer except the last.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.learning.examples import feature_sql
from closebell.learning.numerics import DenseModel, to_matrix
from closebell.learning.spec import DATE_PARTS
from closebell.operators.skew import join_skewed, salt_join_inputs
from closebell.sources.schemas import BAR_FEATURES

ALL_FEATURES = (*BAR_FEATURES, *DATE_PARTS)
MODELS_PER_GROUP = 32


def is_well_formed(features: Sequence[str] = BAR_FEATURES) -> Column:
    """Return whether a model is valid: known features, finite values, compatible shapes and a single output."""
    return model_validation_error(features).isNull()


def model_validation_error(features: Sequence[str] = BAR_FEATURES) -> Column:
    """Return a model's error code (``bad_inputs``, ``no_single_output`` or ``bad_layers``), or null if it is valid."""

    def all_finite_sql(array_sql: str) -> str:
        return f"forall({array_sql}, x -> abs(x) < double('inf'))"

    valid_inputs_sql = f"""
        size(inputs) > 0 and forall(inputs, i -> i.feature in ({", ".join(map(repr, features))})
                                                 and {all_finite_sql("array(i.center, i.spread)")})
    """
    valid_layer_sql = f"""
        size(layer.weights) > 0 and size(layer.biases) = size(layer.weights) and {all_finite_sql("layer.biases")}
        and size(get(layer.weights, 0)) = if(depth = 0, size(inputs), size(layers[depth - 1].weights))
        and forall(layer.weights, row -> size(row) = size(layer.weights[0]) and {all_finite_sql("row")})
    """
    return F.expr(f"""
        case when ({valid_inputs_sql}) is not true then 'bad_inputs'
             when (size(try_element_at(layers, -1).weights) = 1) is not true then 'no_single_output'
             when forall(transform(layers, (layer, depth) -> {valid_layer_sql}), sound -> sound) is not true
                 then 'bad_layers' end
        """)


def parameter_count() -> Column:
    """Count the weights and biases of a well-formed model."""
    return F.expr(
        "aggregate(layers, 0L, (n, layer) -> n + size(layer.weights) * (1L + size(layer.weights[0])))"
    )


def model_output() -> Column:
    """Evaluate a well-formed model on the bar in the same row. Best suited to scoring only a few bars per model."""
    feature_cases = " ".join(
        f"when '{name}' then {feature_sql(name)}" for name in ALL_FEATURES
    )
    return F.expr(f"""
        aggregate(
            sequence(1, size(layers)),
            transform(inputs, i -> if(i.spread = 0, 0, (case i.feature {feature_cases} end - i.center) / i.spread)),
            (incoming, depth) -> zip_with(layers[depth - 1].weights, layers[depth - 1].biases, (row, bias) -> greatest(
                aggregate(zip_with(row, incoming, (w, x) -> w * x), 0D, (total, term) -> total + term) + bias,
                if(depth < size(layers), 0, null))))[0]
        """)


def score_bars(models: DataFrame, features: DataFrame) -> DataFrame:
    """Add each well-formed model's ``prediction`` to a small set of rows for its stock, keeping all feature columns."""
    # File size is a poor estimate of the decoded weights' size, so it must not trigger a broadcast of the models. Spark
    # never broadcasts the preserved side of an outer join, but can still broadcast the bars.
    joined = join_skewed(
        models.select("model_name", "team", "symbol", "inputs", "layers"),
        features,
        "symbol",
        "left",
    )
    prediction = F.explode(F.when(F.isnotnull("bar_date"), F.array(model_output())))
    return joined.withColumn("prediction", prediction).drop("inputs", "layers")


def score_histories(
    models: DataFrame, features: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return each ``well_formed`` model's ``prediction`` for every row of its stock, along with ``passthrough_cols``.

    A join would copy a model's weights onto every bar. Instead, models and bars are cogrouped and each model scores a
    full history by matrix multiplication. Stocks with many models are salted, with the bars replicated for each salt
    value (``lane``), which limits each group to a few dozen models and one stock's history.
    """
    feature_exprs = (
        f"{feature_sql(name)} as {name}"
        for name in ALL_FEATURES
        if name not in passthrough_cols
    )
    bars = features.selectExpr("symbol", *passthrough_cols, *feature_exprs)
    passthrough_ddl = ", ".join(
        f"{name}: {dict(bars.dtypes)[name]}" for name in passthrough_cols
    )

    def score_group(group_models: pa.Table, history: pa.Table) -> pa.Table:
        feature_matrix = to_matrix(history, ALL_FEATURES)
        predictions = np.empty((len(group_models), len(history)))
        for i, (inputs, layers) in enumerate(
            zip(group_models["inputs"], group_models["layers"])
        ):
            model = DenseModel.from_arrow(inputs, layers)
            predictions[i] = model.predict(
                feature_matrix[:, [ALL_FEATURES.index(name) for name in model.features]]
            )
        repeated = history.select(passthrough_cols).take(
            np.tile(np.arange(len(history)), len(group_models))
        )
        scores = repeated.append_column("prediction", pa.array(predictions.ravel()))
        structs = pa.StructArray.from_arrays(
            [col.combine_chunks() for col in scores.columns], scores.column_names
        )
        scores_per_model = pa.ListArray.from_arrays(
            np.arange(len(group_models) + 1) * len(history), structs
        )
        return group_models.select(["symbol", "model_name"]).append_column(
            "scores", scores_per_model
        )

    weights = models.filter("well_formed").select(
        "symbol", "model_name", "inputs", "layers"
    )
    salted_models, salted_bars = salt_join_inputs(
        weights, bars, "symbol", "model_name", MODELS_PER_GROUP, census=models
    )
    cogrouped = salted_models.groupBy("symbol", "lane").cogroup(
        salted_bars.groupBy("symbol", "lane")
    )
    schema = f"symbol string, model_name string, scores array<struct<{passthrough_ddl}, prediction: double>>"
    return cogrouped.applyInArrow(score_group, schema).select(
        "symbol", "model_name", F.inline("scores")
    )
