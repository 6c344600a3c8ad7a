"""DuckDB SQL equivalents of the experiment tracking jobs and reports."""

_RUNS = """
    runs AS (
        SELECT *, count(*) OVER (PARTITION BY run_id) AS uploads FROM training_runs
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY upload_id DESC) = 1)"""

_EPOCHS = f"""
    {_RUNS},
    entries AS (
        SELECT *
        FROM (SELECT run_id, generate_subscripts(history, 1) AS entry_no, unnest(history, max_depth := 2) FROM runs)
        WHERE phase IS NOT NULL AND output_name IS NOT NULL AND metric IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, phase, output_name, metric ORDER BY entry_no) = 1),
    epochs AS (
        SELECT * REPLACE (CASE WHEN isfinite(x) THEN x END AS x)
        FROM (SELECT run_id, phase, output_name, metric, CAST(generate_subscripts(per_epoch, 1) - 1 AS INT) AS epoch,
                  unnest(per_epoch) AS x
              FROM entries))"""

SYNC_RUN_RECORDS = f"""
WITH {_RUNS}
SELECT run_id, upload_id, team, company, run_status, started_at, uploads,
    'file:///tracking/mlruns/0/' || run_id || '/artifacts' AS artifact_uri, runs.artifact_uri AS source_uri
FROM runs
"""

RUN_RECORDS = f"""
WITH {_RUNS}, specs AS (SELECT *, CASE WHEN json_valid(config_json) THEN config_json END AS spec FROM runs)
SELECT run_id, company AS stock, config_file, 'data_' || company || '.csv' AS data_file,
    CASE WHEN json_type(spec, '$.model.type') = 'VARCHAR' THEN spec ->> '$.model.type' END AS model_type,
    concat_ws('_', company, coalesce(model_type, 'None'), coalesce(team, 'None'),
              strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S')) AS run_name,
    'trained_model_' || run_name || '.zip' AS model_file,
    'Predictions_' || company || '_trained_model_' || run_name || '_' || coalesce(team, 'None') || '.csv' AS log_file,
    company || '/trained_model_' || run_name AS report_folder,
    'api_experiment_run_' || run_name || '.zip' AS results_file
FROM specs
"""

FLATTEN_RUN_METRICS = f"""
WITH {_EPOCHS}
SELECT * EXCLUDE (x), phase || '_' || metric AS metric_key, x AS metric_value
FROM epochs WHERE output_name != 'combined'
"""

LEARNING_CURVES = f"""
WITH {_EPOCHS}
SELECT run_id, output_name, metric, epoch, t.x AS training_value, v.x AS validation_value, v.x - t.x AS gap
FROM (FROM epochs WHERE phase = 'training') t
    FULL JOIN (FROM epochs WHERE phase = 'validation') v USING (run_id, output_name, metric, epoch)
"""

BEST_RUN_PER_STOCK = f"""
WITH {_EPOCHS}, losses AS (FROM epochs WHERE output_name = 'combined' AND metric = 'loss' AND x IS NOT NULL)
SELECT lower(team) AS team, company, run_id, count(DISTINCT run_id) OVER stock AS runs, epoch AS best_epoch,
    v.x AS validation_loss, t.x AS test_loss
FROM runs JOIN (FROM losses WHERE phase = 'validation') v USING (run_id)
    LEFT JOIN (FROM losses WHERE phase = 'test') t USING (run_id, epoch)
WHERE run_status = 'FINISHED' AND team IS NOT NULL
WINDOW stock AS (PARTITION BY lower(team), company)
QUALIFY row_number() OVER (stock ORDER BY v.x, started_at DESC, run_id, epoch) = 1
"""
