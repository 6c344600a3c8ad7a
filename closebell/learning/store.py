"""The model store: one row per model name, with weights, input scaling and training run metadata."""

from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.learning.scoring import is_well_formed, parameter_count
from closebell.operators.skew import with_distributed_row_number
from closebell.sources.landed import read_landed
from closebell.sources.packed_weights import PACKED_WEIGHTS
from closebell.sources.schemas import (
    HISTORY_TYPE,
    PREDICTIONS_TYPE,
    SCHEMAS,
    arrow_schema,
    to_ddl,
)
from closebell.sources.tables import Table

MODEL_COLUMNS = SCHEMAS["saved_models"] | {"well_formed": "boolean"}

# A trained model and its run metadata share one row, so they are written atomically.
RUN_COLUMNS = {
    **dict.fromkeys(
        (
            "run_id",
            "series",
            "company",
            "data_file",
            "model_type",
            "config_file",
            "config_json",
        ),
        "string",
    ),
    "seed": "bigint",
    "kept_epoch": "int",
    "error": "string",
    "history": HISTORY_TYPE,
    "predictions": PREDICTIONS_TYPE,
}

# Keep row groups small: a decoded network is close to 1 MB, and readers decode a whole row group at a time.
WRITE_OPTIONS = {"parquet.block.size": 16 * 2**20, "parquet.page.size.row.check.min": 8}
# Weights rarely repeat, so only a codec with entropy coding compresses them.
WRITE_OPTIONS |= {"compression": "zstd", "parquet.enable.dictionary": False}
# Min/max statistics on packed weights would store two whole networks per page.
WRITE_OPTIONS |= {f"parquet.column.statistics.enabled#{PACKED_WEIGHTS}": False}


class ModelStore(Table):
    """A table of models keyed by name. Models are validated once on save, with the result stored in ``well_formed``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            ["model_name"],
            write_options=WRITE_OPTIONS,
            heavy_rows=True,
            singles=["layers"],
        )
        # The earliest files may contain only doubles, so a schema inferred from them would omit later weight columns.
        self.declare(_to_store_schema(spark.sql("select true as well_formed")))

    def save(self, *batches: DataFrame) -> "ModelStore":
        """Upsert models by name, with one commit per batch."""
        return self.upsert_parts([_to_store_schema(models) for models in batches])

    def save_one(self, name: str, model: dict) -> "ModelStore":
        """Save the ``inputs`` and ``layers`` of a model that is not specific to one stock."""
        record = {
            "model_name": name,
            "trained_at": datetime.now(UTC),
            "serving": False,
            "well_formed": True,
        }
        arrow_table = pa.Table.from_pylist(
            [record | model], arrow_schema(to_ddl(MODEL_COLUMNS))
        )
        return self.save(self.spark.createDataFrame(arrow_table))

    def holds(self, name: str) -> bool:
        """Return whether a model with this name exists."""
        return (
            self.exists()
            and not self.read().filter(F.col("model_name") == name).isEmpty()
        )

    def load(self, name: str) -> dict:
        """Load a model by name."""
        row = (
            self.read()
            .filter(F.col("model_name") == name)
            .select(*MODEL_COLUMNS)
            .first()
        )
        if row is None:
            raise LookupError(
                f"The model store at {self.path} has no model named {name!r}"
            )
        return row.asDict(recursive=True)


def read_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Read models with ``well_formed`` from the store, or else the landed table, optionally filtered by name."""
    if store_dir:
        models = ModelStore(spark, store_dir).read().select(*MODEL_COLUMNS)
    else:
        models = read_landed(spark, data_dir, "saved_models").withColumn(
            "well_formed", is_well_formed()
        )
    if not names:
        return models
    models = models.filter(F.col("model_name").isin(*names))
    missing_names = set(names).difference(
        models.agg(F.collect_set("model_name")).first()[0]
    )
    if missing_names:
        raise LookupError(
            f"The model store has no model named {', '.join(map(repr, sorted(missing_names)))}"
        )
    return models


def deployed(models: DataFrame) -> DataFrame:
    """Filter to models that are serving and well-formed."""
    return models.filter("serving and well_formed")


def catalog(models: DataFrame) -> DataFrame:
    """Return each model's shape, validity and version number within its team and stock."""
    summaries = models.select(
        "model_name",
        "team",
        "symbol",
        "trained_at",
        F.struct(F.lower("team"), "symbol").alias("lineage"),
        "serving",
        "well_formed",
        F.expr("coalesce(array_size(inputs), 0) as n_inputs"),
        F.expr("coalesce(array_size(layers), 0) as n_layers"),
        F.when(F.col("well_formed"), parameter_count()).alias("n_parameters"),
    )
    hour_bucket = F.floor(F.unix_seconds("trained_at") / 3600)
    return with_distributed_row_number(
        summaries, ["lineage"], hour_bucket, ["trained_at", "model_name"]
    ).selectExpr(
        *(name for name in summaries.columns if name not in ("trained_at", "lineage")),
        "place as model_version",
        "place = places as is_latest",
    )


def _to_store_schema(models: DataFrame) -> DataFrame:
    if "well_formed" not in models.columns:
        models = models.withColumn("well_formed", is_well_formed())
    existing_cols = set(models.columns)
    cast_exprs = (
        f"cast({name if name in existing_cols else 'null'} as {data_type}) as {name}"
        for name, data_type in (MODEL_COLUMNS | RUN_COLUMNS).items()
    )
    return models.selectExpr(*cast_exprs, *(existing_cols & {PACKED_WEIGHTS}))
