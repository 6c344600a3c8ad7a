"""Incremental accuracy metrics, stored as moments that support merge and retraction to avoid rescanning a log.

A pair is a day's close and the forecast from the previous logged day. An appended day adds one pair. A late-arriving
day replaces the pair that spanned it with two, and a rerun replaces the two adjacent pairs. Means and scatters (sums of
squared deviations) merge as in Chan, Golub and LeVeque (1979); retraction uses the same formula with a negative count.

A log's state is one row with its key, its sorted ``days`` and its ``moments``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.logs import DAY_KEY, deduplicate_log, with_previous_forecast
from closebell.sources.schemas import LOG_KEY

# A max aggregate does not support retraction, so track this many of the largest errors as replacements.
MAX_TRACKED_ERRORS = 8
# A retraction that leaves less than this fraction of a sum loses too much precision (catastrophic cancellation).
MIN_REMAINING_FRACTION = 1e-4

_ADDITIVE_FIELDS = ("pairs", "percent_pairs", "abs_sum", "square_sum", "percent_sum")
_VARIANCE_COLUMNS = ("error", "target")
_PAIR_VALUES = ("close_px", "prediction")
_METRICS = {
    "pairs": "pairs",
    "mean_error": "if(pairs > 0, error_mean, null)",
    "mae": "try_divide(abs_sum, pairs)",
    "mse": "try_divide(square_sum, pairs)",
    "rmse": "sqrt(try_divide(square_sum, pairs))",
    "max_abs_error": "get(largest, 0).size",
    "error_std": "if(pairs > 1, sqrt(error_scatter / (pairs - 1)), null)",
    "mape": "try_divide(percent_sum, percent_pairs)",
    "r2": "1 - try_divide(square_sum, target_scatter)",
}


def compute_log_states(entries: DataFrame) -> DataFrame:
    """Compute each log's state from all of its stored entries."""
    pairs = with_previous_forecast(deduplicate_log(entries, _PAIR_VALUES))
    days = F.sort_array(F.collect_list("bar_date")).alias("days")
    return pairs.groupBy(*LOG_KEY).agg(
        days, _aggregate_moments("true").alias("moments")
    )


def get_affected_states(states: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the previous ``moments``, all ``days`` and the ``affected_days`` of each log with new entries.

    The affected days are those of the new entries plus the adjacent logged days. Only their entries need to be read.
    """
    new_days = new_entries.groupBy(*LOG_KEY).agg(
        F.collect_set("bar_date").alias("new_days")
    )
    flagged_days_sql = """array_sort(transform(array_except(coalesce(days, array()), new_days), day -> struct(day, false as new))
                           || transform(new_days, day -> struct(day, true as new)))"""
    affected_days_sql = "filter(marked, (own, at) -> own.new or get(marked, at - 1).new or get(marked, at + 1).new)"
    logs = new_days.join(states, list(LOG_KEY), "left").withColumn(
        "marked", F.expr(flagged_days_sql)
    )
    return logs.selectExpr(
        *LOG_KEY,
        "marked.day as days",
        "moments",
        f"{affected_days_sql}.day as affected_days",
    )


def update_states(
    affected_states: DataFrame, entries: DataFrame, is_new: Column
) -> DataFrame:
    """Apply new entries to the affected states. ``entries`` must also include the existing entries of affected days.

    ``is_exact`` is false if a retraction removed most of a sum or all tracked largest errors, e.g. when an extreme
    outlier price is corrected. Only those states need to be recomputed from the full log.
    """
    affected_days = affected_states.select(
        *LOG_KEY, F.explode("affected_days").alias("bar_date")
    )
    # Build the affected days' pairs before (sign -1) and after (sign +1) the update. Unchanged pairs cancel out.
    signs = F.explode(F.when(is_new, F.lit([1])).otherwise(F.lit([-1, 1])))
    versions = entries.join(affected_days, list(DAY_KEY), "left_semi").withColumn(
        "sign", signs
    )
    keys = [*LOG_KEY, "sign"]
    pairs = with_previous_forecast(deduplicate_log(versions, _PAIR_VALUES, keys), keys)
    net_pairs = pairs.groupBy(*DAY_KEY, "target", "error").agg(
        F.sum("sign").alias("sign")
    )
    deltas = net_pairs.groupBy(*LOG_KEY).agg(
        _aggregate_moments("sign > 0").alias("added"),
        _aggregate_moments("sign < 0").alias("retracted"),
    )

    # A new log has nothing to retract, so its empty retracted moments also serve as its initial state.
    logs = affected_states.join(deltas, list(LOG_KEY)).withColumn(
        "before", F.coalesce("moments", "retracted")
    )
    merged = logs.withColumn("grown", _merge_moments("before", "added", "+"))
    updated = merged.withColumn(
        "moments",
        _merge_moments("grown", "retracted", "-").withField(
            "largest", _update_largest_errors()
        ),
    )
    sum_fields = (*_ADDITIVE_FIELDS, *(f"{name}_scatter" for name in _VARIANCE_COLUMNS))
    precision_check = " and ".join(
        f"nanvl(moments.{name}, -1) >= {MIN_REMAINING_FRACTION} * grown.{name}"
        for name in sum_fields
    )
    is_exact = f"retracted.pairs = 0 or size(moments.largest) > 0 and {precision_check} as is_exact"
    return updated.selectExpr(*LOG_KEY, "days", "moments", is_exact)


def compute_state_metrics(states: DataFrame) -> DataFrame:
    """Derive each log's regression metrics from its state, matching those in its report."""
    flattened = states.select(*LOG_KEY, "days", "moments.*")
    metrics = (f"{formula} as {name}" for name, formula in _METRICS.items())
    return flattened.selectExpr(*LOG_KEY, "size(days) - 1L as aligned_rows", *metrics)


def _aggregate_moments(condition: str) -> Column:
    """Aggregate the moments of the pairs matching ``condition``. Constant values give an exact mean and zero scatter."""
    filter_sql = f"filter (where error is not null and {condition})"
    percent_error = "try_divide(100 * abs(error), abs(target))"
    variance_fields = (
        f"""zeroifnull(if(min({name}) {filter_sql} = max({name}) {filter_sql}, min({name}) {filter_sql}, avg({name}) {filter_sql}))
                as {name}_mean,
            zeroifnull(var_pop({name}) {filter_sql} * count(*) {filter_sql}) as {name}_scatter"""
        for name in _VARIANCE_COLUMNS
    )
    sorted_errors = f"sort_array(collect_list(struct(abs(error) as size, bar_date)) {filter_sql}, false)"
    return F.expr(f"""
        struct(count(*) {filter_sql} as pairs, count({percent_error}) {filter_sql} as percent_pairs,
               zeroifnull(sum(abs(error)) {filter_sql}) as abs_sum, zeroifnull(sum(error * error) {filter_sql}) as square_sum,
               zeroifnull(sum({percent_error}) {filter_sql}) as percent_sum, {", ".join(variance_fields)},
               slice({sorted_errors}, 1, {MAX_TRACKED_ERRORS}) as largest)
        """)


def _merge_moments(base: str, delta: str, sign: str) -> Column:
    """Add the ``delta`` moments to ``base`` or retract them, depending on ``sign``. Omits the largest errors."""
    weight = f"zeroifnull(try_divide({sign}{delta}.pairs, {base}.pairs {sign} {delta}.pairs))"
    fields = [
        f"{base}.{name} {sign} {delta}.{name} as {name}" for name in _ADDITIVE_FIELDS
    ]
    for name in _VARIANCE_COLUMNS:
        mean, scatter = f"{name}_mean", f"{name}_scatter"
        mean_diff = f"({delta}.{mean} - {base}.{mean})"
        fields += [
            f"{base}.{mean} + {weight} * {mean_diff} as {mean}",
            f"{base}.{scatter} {sign} {delta}.{scatter} + {base}.pairs * {weight} * {mean_diff} * {mean_diff} as {scatter}",
        ]
    return F.expr(f"struct({', '.join(fields)})")


def _update_largest_errors() -> Column:
    """Update the largest errors, dropping any below the previous tracked minimum if an untracked one could be larger."""
    candidates = "array_except(before.largest, retracted.largest) || added.largest"
    is_rank_known = (
        "size(before.largest) = before.pairs or own >= array_min(before.largest)"
    )
    return F.expr(
        f"slice(sort_array(filter({candidates}, own -> {is_rank_known}), false), 1, {MAX_TRACKED_ERRORS})"
    )
