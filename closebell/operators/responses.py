"""Build JSON requests for model services that run outside Spark, and parse their responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.json_values import number_at, parse_object, string_at
from closebell.functions.vocabulary import (
    FORECAST_FIELD,
    HEADERS,
    LABEL_WORDS,
    to_german,
)
from closebell.operators.logs import DAY_KEY
from closebell.operators.series import with_pushdown_barrier, get_latest_rows
from closebell.operators.skew import join_skewed
from closebell.sources.schemas import BAR_FEATURES, BAR_KEY, BAR_VALUES

IS_USABLE = "status in ('number', 'class')"


def with_payload(features: DataFrame) -> DataFrame:
    """Add each bar's request ``payload``: a JSON object mapping German column names to single-element lists."""
    values = {
        "bar_date": F.col("bar_date").cast("string"),
        **{name: F.col(name) for name in BAR_FEATURES},
        **{label: to_german(label) for label in LABEL_WORDS},
    }
    request = F.struct(
        *(F.array(value).alias(HEADERS[name]) for name, value in values.items())
    )
    return features.withColumn("payload", F.to_json(request))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into ``prediction`` or ``predicted_action``, ``seen_close`` and ``status``.

    The status is ``number`` or ``class`` for a usable response, ``bad_body`` if the body is not exactly one complete
    JSON object, and ``no_prediction`` for an object without a forecast.
    """
    status = (
        F.when(F.col("answer").isNull(), "bad_body")
        .when(F.col("prediction").isNotNull(), "number")
        .when(F.col("predicted_action").isNotNull(), "class")
        .otherwise("no_prediction")
    )
    parsed = with_pushdown_barrier(
        responses, "answer", parse_object("body", FORECAST_FIELD, HEADERS["close_px"])
    ).withColumns(
        {
            "prediction": number_at(f"answer.{FORECAST_FIELD}", "$"),
            "predicted_action": string_at(f"answer.{FORECAST_FIELD}", "$"),
            "seen_close": number_at(f"answer.{HEADERS['close_px']}", "$"),
        }
    )
    return parsed.withColumn("status", status).drop("answer")


def unusable_responses(parsed: DataFrame) -> DataFrame:
    """Return responses without a forecast, keeping their original columns and using the status as ``reason``."""
    unusable = parsed.filter(f"not {IS_USABLE}").withColumnRenamed("status", "reason")
    return unusable.drop("prediction", "predicted_action", "seen_close")


def get_first_usable_responses(parsed: DataFrame) -> DataFrame:
    """Return the first usable response per log and day, ignoring later retries."""
    usable = parsed.filter(IS_USABLE).selectExpr(
        *DAY_KEY,
        "~response_id as earliness",
        "prediction",
        "predicted_action",
        "seen_close",
    )
    return get_latest_rows(usable, DAY_KEY, ["earliness"]).drop("earliness")


def attach_bars(parsed: DataFrame, bars: DataFrame) -> DataFrame:
    """Left join each response to its bar. The close in the response takes precedence over the bar's close."""
    joined = join_skewed(
        parsed,
        bars.selectExpr(*BAR_KEY, *BAR_VALUES, "true as has_bar"),
        BAR_KEY,
        "left",
    )
    joined = joined.withColumns(
        {
            "has_bar": F.isnotnull("has_bar"),
            "close_px": F.coalesce("seen_close", "close_px"),
        }
    )
    return joined.drop("seen_close")
