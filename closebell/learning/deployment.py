"""Deploy and retire stored models without retraining.

A slot is a (team, symbol) pair, with a case-insensitive team. Deploying a model makes it the only serving model in
its slot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.learning.store import ModelStore
from closebell.operators.series import get_latest_rows
from closebell.operators.skew import join_skewed
from closebell.sources.tables import Table

DEPLOY, RETIRE = "deploy", "retire"


def latest_model_per_slot(models: DataFrame) -> DataFrame:
    """Return the latest ``model_name`` for each ``slot``, breaking ties by the greatest name."""
    versions = _with_slot(models).select("slot", "trained_at", "model_name")
    return get_latest_rows(versions, ["slot"], ["trained_at", "model_name"])


def plan_deployment_changes(models: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the outcome of ``(model_name, request)`` rows for each stored model and each unknown model name.

    Deployment is refused for a model that is malformed or has no symbol, leaving its slot unchanged. If several models
    are requested for one slot, the latest is deployed. A model with both a deploy and a retire request is retired.
    """
    actions = requests.groupBy("model_name").agg(
        F.bool_and(F.col("request") == DEPLOY).alias("wanted")
    )
    stored = _with_slot(models).select(
        "model_name", "team", "symbol", "slot", "trained_at", "serving", "well_formed"
    )
    joined = stored.withColumnRenamed("serving", "was_serving").join(
        actions, "model_name", "full"
    )
    joined = joined.withColumn(
        "can_serve", F.expr("well_formed and symbol is not null")
    )
    to_deploy = latest_model_per_slot(joined.filter("wanted and can_serve")).selectExpr(
        "slot", "model_name as chosen"
    )
    target_state = join_skewed(joined, to_deploy, "slot", "left").withColumn(
        "serving",
        F.expr("coalesce(model_name = chosen, was_serving and wanted is not false)"),
    )
    outcome_sql = """
        case when was_serving is null then 'unknown'
             when wanted and not can_serve then 'refused'
             when serving and not was_serving then 'deployed'
             when was_serving and not serving then 'retired'
             when wanted and not serving then 'superseded'
             else 'unchanged' end
    """
    return target_state.withColumn("outcome", F.expr(outcome_sql)).selectExpr(
        *("model_name", "team", "symbol", "was_serving", "serving", "outcome"),
        "if(outcome = 'retired', chosen, null) as replaced_by",
    )


def apply_requests(store: ModelStore, requests: DataFrame, out: str) -> DataFrame:
    """Apply requests to the store in a single commit and return the report, which is saved as ``deployment``."""
    report = (
        Table(store.spark, f"{out}/deployment")
        .overwrite(plan_deployment_changes(store.read(), requests))
        .read()
    )
    changed = report.filter("serving != was_serving")
    if not changed.isEmpty():
        store.update(changed, "serving")
    return report


def _with_slot(models: DataFrame) -> DataFrame:
    return models.withColumn("slot", F.struct(F.lower("team").alias("team"), "symbol"))
