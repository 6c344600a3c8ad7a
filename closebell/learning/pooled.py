"""Pooled MLlib models, fitted across all stocks."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.learning.examples import feature_sql, with_chronological_phase
from closebell.operators.features import recommendation, with_day_labels
from closebell.operators.feeds import (
    filter_valid_dates,
    join_indicators,
    get_readings_for_bars,
    deduplicate_vendor_bars,
)
from closebell.operators.gate import in_bounds
from closebell.operators.series import (
    fill_missing_with_zero,
    date_ordered_window,
    get_last_n_bars,
    nullify_non_finite,
)
from closebell.session import cached, materialize
from closebell.sources.schemas import BAR_KEY, BAR_VALUES, INDICATORS

# The names under which the two models are stored.
LINEAR_MODEL = "pooled_linear"
ACTION_MODEL = "action_classifier"

PROBABILITY_EPSILON = 1e-6
SATURATED_LOG_ODDS = 20.0

# The classifier's features. They are boolean, so they are comparable across price levels and price outliers cannot
# dominate the fit.
ACTION_SIGNALS = {
    "closed_up": "close_px > open_px",
    "closed_up_before": "lag(close_px > open_px) over (partition by symbol order by bar_date)",
    "above_average": "close_px > sma",
    "strong": "rsi > 50",
}


def with_action_signals(bars: DataFrame) -> DataFrame:
    """Add the classifier's features to unimputed bars with indicators. Null signals default to false."""
    return bars.withColumns(
        {
            name: F.expr(f"coalesce({signal}, false)")
            for name, signal in ACTION_SIGNALS.items()
        }
    )


def action_examples(
    vendor_bars: DataFrame, vendor_indicators: DataFrame, cutoff: date
) -> DataFrame:
    """Build examples with each bar's signals and ``phase``, using the next bar's recommendation as the ``label``."""
    bars = with_action_signals(
        join_indicators(
            deduplicate_vendor_bars(vendor_bars), vendor_indicators, ["sma", "rsi"]
        )
    )
    labelled = bars.select(
        *BAR_KEY,
        *ACTION_SIGNALS,
        F.lead(recommendation()).over(date_ordered_window()).alias("label"),
    )
    return with_chronological_phase(labelled, cutoff).filter("phase is not null")


def fit_action_classifier(train_df: DataFrame) -> dict:
    """Fit a logistic regression that outputs the log odds of a buy, and return its ``inputs`` and ``layers``.

    Rows are pre-aggregated by signals and label, so the data is scanned once and the solver iterates over at most
    32 weighted rows.
    """
    inputs = [
        {"feature": name, "center": 0.0, "spread": 1.0} for name in ACTION_SIGNALS
    ]
    counts = train_df.groupBy("label", *ACTION_SIGNALS).count()
    weighted_df = counts.repartition(1).select(
        F.expr("double(label = 'buy') as label"), "count", scaled_vector(inputs)
    )
    with cached(weighted_df):
        buy_rate = weighted_df.agg(F.expr("sum(label * count) / sum(count)")).first()[0]
        if buy_rate in (None, 0, 1):
            log_odds = {None: 0.0, 0: -SATURATED_LOG_ODDS, 1: SATURATED_LOG_ODDS}[
                buy_rate
            ]
            return linear_model(inputs, [0.0] * len(inputs), log_odds)
        model = LogisticRegression(weightCol="count", family="binomial").fit(
            weighted_df
        )
    return linear_model(inputs, model.coefficients.toArray().tolist(), model.intercept)


def linear_output(model: dict) -> Column:
    """Return an arithmetic expression that evaluates a linear model on a feature row."""
    (layer,) = model["layers"]
    terms = (
        f"{weight!r}D * {_scaled_feature_sql(scaling)}"
        for weight, scaling in zip(layer["weights"][0], model["inputs"])
    )
    return F.expr(" + ".join([*terms, f"{layer['biases'][0]!r}D"]))


def with_predicted_action(examples: DataFrame, model: dict) -> DataFrame:
    """Add the classifier's ``buy_probability``, strictly between 0 and 1, and ``predicted_action``."""
    probability = 1 / (1 + F.exp(-linear_output(model)))
    clipped = F.greatest(
        F.lit(PROBABILITY_EPSILON), F.least(F.lit(1 - PROBABILITY_EPSILON), probability)
    )
    scored = examples.withColumn("buy_probability", clipped)
    return scored.withColumn(
        "predicted_action", F.expr("if(buy_probability >= 0.5, 'buy', 'sell')")
    )


def latest_forecasts(
    vendor_bars: DataFrame,
    vendor_indicators: DataFrame,
    regressor: dict,
    classifier: dict,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each stock's latest bar with both pooled models, dropping bars that fail the data quality checks."""
    # The signals need a one-bar lookback.
    recent_bars = get_last_n_bars(
        filter_valid_dates(vendor_bars), "bar_date", ["fetched_at"], 2
    )
    recent_bars = materialize(nullify_non_finite(recent_bars, BAR_VALUES), output_dir)
    latest_bars = with_action_signals(
        join_indicators(
            recent_bars, get_readings_for_bars(recent_bars, vendor_indicators)
        )
    ).filter("age = 1")
    features = with_day_labels(
        fill_missing_with_zero(latest_bars, (*BAR_VALUES, *INDICATORS))
    ).filter(in_bounds())
    return with_predicted_action(
        features.withColumn("prediction", linear_output(regressor)), classifier
    )


def classifier_metrics(scored: DataFrame) -> DataFrame:
    """Compute accuracy and log loss per phase."""
    return scored.groupBy("phase").agg(
        F.expr("count(*) as n_rows"),
        F.expr("avg(int(predicted_action = label)) as accuracy"),
        F.expr(
            "-avg(ln(if(label = 'buy', buy_probability, 1 - buy_probability))) as log_loss"
        ),
    )


def scaled_vector(inputs: list[dict]) -> Column:
    """Assemble the scaled inputs into a ``features`` vector column."""
    return array_to_vector(
        F.expr(f"array({', '.join(map(_scaled_feature_sql, inputs))})")
    ).alias("features")


def linear_model(inputs: list[dict], weights: list[float], intercept: float) -> dict:
    """Build a linear model in the model store's format."""
    return {"inputs": inputs, "layers": [{"weights": [weights], "biases": [intercept]}]}


def _scaled_feature_sql(scaling: dict) -> str:
    if not scaling["spread"]:
        return "0D"
    return f"(({feature_sql(scaling['feature'])} - {scaling['center']!r}D) / {scaling['spread']!r}D)"
