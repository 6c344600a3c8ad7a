"""DuckDB SQL equivalents of the serving jobs."""

from closebell.plans.common_sql import (
    BAR_VALUES,
    EXAMPLES,
    FEATURES,
    INDICATORS,
    LOG_KEY,
    LOG_DAYS,
    VENDOR_BARS,
)

_FEATURE_COLUMNS = (*BAR_VALUES, *INDICATORS, "diff")

MODELS = f"""
    model_inputs AS (
        SELECT model_name, generate_subscripts(inputs, 1) AS input_no, unnest(inputs, recursive := true)
        FROM saved_models),
    model_layers AS (
        SELECT model_name, depth, layer.weights AS weights, layer.biases AS biases, depth = n_layers AS is_last,
            coalesce(lag(len(layer.weights)) OVER (PARTITION BY model_name ORDER BY depth), n_inputs) AS incoming
        FROM (SELECT model_name, len(inputs) AS n_inputs, len(layers) AS n_layers,
                  generate_subscripts(layers, 1) AS depth, unnest(layers) AS layer
              FROM saved_models)),
    model_units AS (
        SELECT model_name, depth, is_last, incoming, generate_subscripts(weights, 1) AS unit_no,
            unnest(weights) AS unit_weights, unnest(biases) AS bias
        FROM model_layers),
    broken AS (
        SELECT model_name FROM saved_models WHERE (len(inputs) > 0 AND len(layers) > 0) IS NOT TRUE
        UNION SELECT model_name FROM model_inputs
        WHERE (feature IN {_FEATURE_COLUMNS} AND isfinite(center) AND isfinite(spread)) IS NOT TRUE
        UNION SELECT model_name FROM model_layers
        WHERE (len(weights) > 0 AND len(weights) = len(biases) AND (len(weights) = 1 OR NOT is_last)) IS NOT TRUE
        UNION SELECT model_name FROM model_units
        WHERE (isfinite(bias) AND len(unit_weights) = incoming
               AND len(list_filter(unit_weights, lambda w: isfinite(w))) = incoming) IS NOT TRUE),
    models AS (SELECT *, model_name NOT IN (FROM broken) AS well_formed FROM saved_models)"""

# Runs the model's forward pass for each (model, bar) pair. Requires a CTE named ``requests``.
OUTPUTS = f"""
    passes AS (
        SELECT model_name, bar_date, 0 AS depth, false AS is_last,
            list(CASE WHEN spread = 0 THEN 0 ELSE
                (CASE feature {" ".join(f"WHEN '{name}' THEN {name}" for name in _FEATURE_COLUMNS)} END - center) / spread
                END ORDER BY input_no) AS activations
        FROM requests JOIN model_inputs USING (model_name) GROUP BY model_name, bar_date
        UNION ALL
        SELECT p.model_name, bar_date, u.depth, u.is_last,
            list(greatest(list_dot_product(unit_weights, activations) + bias, CASE WHEN NOT u.is_last THEN 0 END)
                 ORDER BY unit_no)
        FROM passes p JOIN model_units u ON u.model_name = p.model_name AND u.depth = p.depth + 1
        GROUP BY p.model_name, bar_date, u.depth, u.is_last),
    outputs AS (SELECT model_name, bar_date, activations[1] AS prediction FROM passes WHERE is_last)"""


def _json_number(key: str) -> str:
    value = f"TRY_CAST(answer ->> '$.{key}' AS DOUBLE)"
    is_number = f"json_type(answer, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"


RESPONSES = f"""
    answers AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS answer FROM model_responses),
    responses AS (
        SELECT *, {_json_number("Schluss_predictions")} AS prediction, {_json_number("Schluss")} AS seen_close,
            CASE WHEN json_type(answer, '$.Schluss_predictions') = 'VARCHAR'
                 THEN answer ->> '$.Schluss_predictions' END AS predicted_action,
            CASE WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                 WHEN prediction IS NOT NULL THEN 'number' WHEN predicted_action IS NOT NULL THEN 'class'
                 ELSE 'no_prediction' END AS status
        FROM answers)"""

SERVE_LATEST_PREDICTIONS = f"""
WITH RECURSIVE {FEATURES}, {MODELS},
    served AS (
        SELECT * EXCLUDE (inputs, layers),
            CASE WHEN NOT well_formed THEN 'bad_model' WHEN bar_date IS NULL THEN 'no_data'
                 WHEN NOT accepted THEN 'rejected' ELSE 'scored' END AS status
        FROM models LEFT JOIN newest USING (symbol) WHERE serving),
    requests AS (SELECT * FROM served WHERE status = 'scored'), {OUTPUTS}
SELECT model_name, team, symbol, team || '_' || coalesce(company, 'Company') || '_' || model_name AS service_name,
    lower(model_name) AS image_name, status, bar_date, close_px, prediction
FROM served LEFT JOIN outputs USING (model_name, bar_date) LEFT JOIN symbol_directory USING (symbol)
"""

SCORE_FULL_HISTORY = f"""
WITH RECURSIVE {FEATURES}, {MODELS},
    requests AS (SELECT model_name, features.* FROM models JOIN features USING (symbol) WHERE serving AND well_formed),
    {OUTPUTS}
SELECT model_name, symbol, bar_date, close_px, prediction FROM requests JOIN outputs USING (model_name, bar_date)
"""

EVALUATE_SAVED_MODELS = f"""
WITH RECURSIVE {EXAMPLES}, {MODELS},
    requests AS (SELECT model_name, examples.* FROM models JOIN examples USING (symbol) WHERE well_formed), {OUTPUTS}
SELECT model_name, symbol, phase, count(*) AS n_rows, avg(prediction - label) AS mean_error,
    avg(abs(prediction - label)) AS mae, sqrt(avg((prediction - label) ** 2)) AS rmse,
    avg(abs(close_px - label)) AS naive_mae
FROM requests JOIN outputs USING (model_name, bar_date) GROUP BY ALL
"""

MODEL_STORE_CATALOG = f"""
WITH {MODELS},
    sizes AS (SELECT model_name, CAST(sum(len(unit_weights) + 1) AS BIGINT) AS n FROM model_units GROUP BY ALL)
SELECT model_name, team, symbol, serving, well_formed, CAST(coalesce(len(inputs), 0) AS INT) AS n_inputs,
    CAST(coalesce(len(layers), 0) AS INT) AS n_layers, CASE WHEN well_formed THEN n END AS n_parameters,
    CAST(row_number() OVER (lineage ORDER BY trained_at, model_name) AS INT) AS model_version,
    model_version = count(*) OVER lineage AS is_latest
FROM models LEFT JOIN sizes USING (model_name)
WINDOW lineage AS (PARTITION BY lower(team), symbol)
"""

ATTACH_MODEL_RESPONSES = f"""
WITH {VENDOR_BARS}, {RESPONSES}
SELECT response_id, {LOG_KEY}, bar_date, status, fetched_at IS NOT NULL AS has_bar, open_px,
    coalesce(seen_close, close_px) AS close_px, prediction, predicted_action
FROM responses LEFT JOIN bars USING (symbol, bar_date)
"""

APPEND_PREDICTION_LOG = f"""
WITH {LOG_DAYS}, {RESPONSES},
    merged AS (
        SELECT {LOG_KEY}, bar_date, prediction, predicted_action, false AS added FROM log_days
        UNION ALL
        SELECT {LOG_KEY}, bar_date, prediction, predicted_action, true
        FROM responses ANTI JOIN log_days USING ({LOG_KEY}, bar_date) WHERE status IN ('number', 'class')
        QUALIFY row_number() OVER (PARTITION BY {LOG_KEY}, bar_date ORDER BY response_id) = 1)
SELECT {LOG_KEY}, count(*) FILTER (WHERE NOT added) AS days_before, count(*) FILTER (WHERE added) AS days_added,
    max(bar_date) AS last_date, last(prediction ORDER BY bar_date) AS last_prediction,
    last(predicted_action ORDER BY bar_date) AS last_action
FROM merged GROUP BY ALL
"""

DEPLOY_MODELS_JOB = f"""
WITH {MODELS},
    decided AS (
        SELECT model_name, team, symbol, serving AS was_serving, first(model_name) OVER slot AS newest,
            first(well_formed) OVER slot AS granted,
            CASE WHEN granted THEN model_name = newest ELSE serving END AS serves
        FROM models WINDOW slot AS (PARTITION BY lower(team), symbol ORDER BY trained_at DESC, model_name DESC))
SELECT model_name, team, symbol, was_serving, serves AS serving,
    CASE WHEN model_name = newest AND NOT granted THEN 'refused' WHEN serves = was_serving THEN 'unchanged'
         WHEN serves THEN 'deployed' ELSE 'retired' END AS outcome,
    CASE WHEN outcome = 'retired' THEN newest END AS replaced_by
FROM decided
"""
