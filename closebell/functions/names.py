"""Build and parse the names of files, runs, models and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.functions.dates import format_utc_timestamp

# Placeholders for unmatched symbol directory lookups and for missing parts of a name.
UNKNOWN_SYMBOL = "UNKNOWN"
UNKNOWN_COMPANY = "Company"
MISSING_PART = "None"

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255


def base_name(path: str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def company_token(file_name: Column) -> Column:
    """Extract the company from a prediction file name: the second underscore-separated token, or null if absent."""
    return F.get(F.split(file_name, "_"), 1)


def data_file(company: str) -> Column:
    """Build the file name ``data_<company>.csv``."""
    return F.format_string("data_%s.csv", company)


def company_from_data_file(file_name: str) -> Column:
    """Extract the company from a file name built by ``data_file``."""
    return F.regexp_extract(file_name, r"(?s)\Adata_(.*)\.csv\z", 1)


def safe_path_segment(name: Column) -> Column:
    """Sanitize a path segment. Names that are too long or contain a slash or NUL become ``prefix~hash~suffix``."""
    sanitized = F.translate(name, "/\0", "__")
    hashed_name = F.concat_ws(
        "~",
        F.substring(sanitized, 1, 30),
        F.sha2(name, 256),
        F.substring(sanitized, -4, 4),
    )
    return F.when(
        (sanitized == name) & (F.octet_length(name) <= MAX_NAME_BYTES), name
    ).otherwise(hashed_name)


def run_name(company: str, model_type: str, team: str, started_at: str) -> Column:
    """Build the run name ``<company>_<model type>_<team>_<UTC timestamp>``."""
    return F.concat_ws(
        "_",
        company,
        _fill_missing_part(model_type),
        _fill_missing_part(team),
        format_utc_timestamp(started_at),
    )


def model_name(run: Column | str) -> Column:
    """Build the model name ``trained_model_<run name>``."""
    return F.format_string("trained_model_%s", run)


def artifact_names(company: str, team: str, run: str) -> dict[str, Column]:
    """Build the names of all artifacts produced by a training run."""
    model = model_name(run)
    return {
        "model_file": F.format_string("%s.zip", model),
        "log_file": F.format_string(
            "Predictions_%s_%s_%s.csv", company, model, _fill_missing_part(team)
        ),
        "report_folder": F.format_string("%s/%s", company, model),
        "results_file": F.format_string("api_experiment_run_%s.zip", run),
    }


def artifact_uri(root: str, run_id: str) -> Column:
    """Build a run's artifact URI under the tracking root."""
    return F.format_string(
        "file://%s/mlruns/0/%s/artifacts", F.lit(root.rstrip("/")), run_id
    )


def _fill_missing_part(part: str) -> Column:
    return F.coalesce(part, F.lit(MISSING_PART))
