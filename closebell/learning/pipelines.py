"""Model specs as ``pyspark.ml`` pipelines, for use with MLlib's tuning, evaluators and persistence.

A pipeline takes daily bars with their indicator values, which may be missing, and adds a ``prediction``. Fitting also
requires ``label`` and ``phase`` columns; models are fitted on training rows, and validation rows drive early stopping.
"""

import json
import math
import uuid

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasRegParam, HasSeed
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.learning.examples import SEED, collect_series, input_scaling
from closebell.learning.per_stock import fit_series
from closebell.learning.pooled import linear_model, scaled_vector
from closebell.learning.scoring import score_histories
from closebell.learning.spec import ModelSpec, parse_spec
from closebell.operators.series import fill_missing_with_zero, union_all
from closebell.session import materialize, get_partition_count
from closebell.sources.schemas import BAR_VALUES, INDICATORS
from closebell.sources.tables import Table

# Minimal regularization to keep the normal equations solvable despite collinearity (diff is close minus open).
STABILIZING_PENALTY = 1e-9
IS_TRAINING = "phase = 'training'"


def pooled_pipeline(spec: ModelSpec) -> Pipeline:
    """Build a pipeline that imputes, scales and assembles the features, then fits one linear model on all stocks."""
    if spec.hidden_sizes:
        raise ValueError(
            f"{spec.file_name} has hidden layers; networks are fitted per stock"
        )
    scaler = InputScaler(inputCols=list(spec.features))
    return Pipeline(
        stages=[ZeroImputer(), scaler, LeastSquaresRegressor(regParam=spec.penalty)]
    )


def per_stock_pipeline(
    spec: ModelSpec, seed: int = SEED, output_dir: str | None = None
) -> Pipeline:
    """Build a pipeline that fits one model per stock, writing weights to ``output_dir`` or the shared directory."""
    return Pipeline(
        stages=[
            ZeroImputer(),
            PerStockRegressor(spec=spec.as_json, seed=seed, outputDir=output_dir or ""),
        ]
    )


def as_stored_model(pooled_model: PipelineModel) -> dict:
    """Convert a fitted pooled pipeline to the ``inputs`` and ``layers`` used by the model store and scoring jobs."""
    _, scaler, regression = pooled_model.stages
    return linear_model(
        scaler.inputs, regression.coefficients.toArray().tolist(), regression.intercept
    )


class _PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take their params as keyword arguments and persist them on save."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)


class ZeroImputer(_PersistableStage, Transformer):
    """Imputes missing and non-finite prices, volumes and indicators with 0, then derives ``diff`` from the prices."""

    def _transform(self, bars: DataFrame) -> DataFrame:
        return fill_missing_with_zero(bars, (*BAR_VALUES, *INDICATORS)).withColumn(
            "diff", F.expr("close_px - open_px")
        )


class InputScaler(_PersistableStage, Estimator, HasInputCols):
    """Computes the mean and sample standard deviation of each input, including date parts, in one aggregation."""

    def _fit(self, examples: DataFrame) -> "InputScalerModel":
        (inputs,) = (
            examples.filter(IS_TRAINING).agg(input_scaling(self.getInputCols())).first()
        )
        if inputs[0].center is None:
            raise ValueError("There are no training rows to fit a model on")
        # Treat an input whose variance overflows as constant, which excludes it from the fit.
        means, stddevs = zip(
            *(
                (i.center, i.spread) if math.isfinite(i.spread) else (0.0, 0.0)
                for i in inputs
            )
        )
        return InputScalerModel(
            inputCols=self.getInputCols(), centers=means, spreads=stddevs
        )


class InputScalerModel(_PersistableStage, Model, HasInputCols):
    """Adds a ``features`` vector of the z-scored inputs. Zero-variance inputs are set to 0."""

    centers = Param(
        Params._dummy(), "centers", "the mean of each input", TypeConverters.toListFloat
    )
    spreads = Param(
        Params._dummy(),
        "spreads",
        "the standard deviation of each input",
        TypeConverters.toListFloat,
    )

    @property
    def inputs(self) -> list[dict]:
        """Each input's name (``feature``), mean (``center``) and standard deviation (``spread``)."""
        scalings = zip(
            self.getInputCols(),
            self.getOrDefault(self.centers),
            self.getOrDefault(self.spreads),
        )
        return [
            {"feature": feature, "center": mean, "spread": stddev}
            for feature, mean, stddev in scalings
        ]

    def _transform(self, bars: DataFrame) -> DataFrame:
        return bars.withColumn("features", scaled_vector(self.inputs))


class LeastSquaresRegressor(_PersistableStage, Estimator, HasRegParam):
    """Minimizes the mean squared error plus an L2 penalty of ``regParam`` times the squared weights.

    Each partition contributes only sums of products, whose size depends on the number of inputs.
    """

    def _fit(self, examples: DataFrame) -> LinearRegressionModel:
        train_df = examples.filter(IS_TRAINING)
        (label_stddev,) = train_df.agg(F.stddev_pop("label")).first()
        if not math.isfinite(label_stddev):
            raise ValueError(
                "Some training labels are too large for their squared errors to be computed"
            )
        # Compensate for MLlib dividing the penalty by the label standard deviation.
        reg_param = max(self.getRegParam(), STABILIZING_PENALTY) * label_stddev
        return LinearRegression(solver="normal", regParam=reg_param).fit(
            train_df.select("label", "features")
        )


class PerStockRegressor(_PersistableStage, Estimator, HasSeed):
    """Fits a linear model or network to each stock with enough examples. The weights stay distributed in a table."""

    spec = Param(
        Params._dummy(), "spec", "the model spec as JSON", TypeConverters.toString
    )
    outputDir = Param(
        Params._dummy(),
        "outputDir",
        "the folder for the fitted weights",
        TypeConverters.toString,
    )

    def _fit(self, examples: DataFrame) -> "PerStockModel":
        spec = parse_spec(json.loads(self.getOrDefault(self.spec)), self.uid)
        if spec.hidden_sizes:
            # Network training is slow despite its small input, so repartition explicitly to prevent AQE coalescing.
            examples = examples.repartition(
                get_partition_count(examples.sparkSession), "symbol"
            )
        series = collect_series(examples, spec.features, ["symbol"])
        fits = fit_series(series, spec, self.getSeed(), ["symbol"]).drop("predictions")
        return PerStockModel(materialize(fits, self.getOrDefault(self.outputDir)))


class PerStockModel(_PersistableStage, Model):
    """Adds a ``prediction`` to each bar using its stock's model, or null if that fit was skipped or failed.

    ``fits`` has one row per fitted stock, with either the scaling, weights and per-epoch history, or an ``error``.
    """

    def __init__(self, fits: DataFrame | None = None):
        super().__init__()
        self.fits = fits

    def _transform(self, bars: DataFrame) -> DataFrame:
        bars, valid_fits = bars.drop("prediction"), self.fits.filter("error is null")
        models = valid_fits.selectExpr(
            "symbol", "symbol as model_name", "inputs", "layers", "true as well_formed"
        )
        scored = score_histories(
            models, bars, [name for name in bars.columns if name != "symbol"]
        )
        return union_all([bars.join(valid_fits, "symbol", "left_anti"), scored]).select(
            *bars.columns, "prediction"
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the ``fits`` table."""
        return _PerStockModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved by ``write``. The ``fits`` table is read lazily."""
        return _PerStockModelReader(cls)


class _PerStockModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fits.write.parquet(f"{path}/fits")


class _PerStockModelReader(DefaultParamsReader):
    def load(self, path: str) -> PerStockModel:
        model = super().load(path)
        model.fits = self.sparkSession.read.parquet(f"{path}/fits")
        return model


class PipelineStore:
    """Stores fitted pipelines by name in MLlib's native format.

    Each pipeline is saved to a new directory before ``index`` is updated, so an interrupted save leaves the previous
    version in use.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.index = Table(spark, f"{path}/index", ["name"])

    def save(self, name: str, model: PipelineModel, spec: ModelSpec) -> None:
        """Save a pipeline with a copy of its spec, replacing any pipeline with the same name."""
        dir_name = uuid.uuid4().hex
        model.save(f"{self.path}/{dir_name}")
        entry_sql = "select ? as name, ? as folder, ? as config_json, now() as saved_at"
        self.index.upsert(
            self.index.spark.sql(entry_sql, [name, dir_name, spec.as_json])
        )

    def folder(self, name: str) -> str | None:
        """Return the named pipeline's path for ``PipelineModel.load``, or None if it has not been saved."""
        entry = (
            self.index.exists()
            and self.index.read().filter(F.col("name") == name).first()
        )
        return f"{self.path}/{entry.folder}" if entry else None

    def load(self, name: str) -> PipelineModel:
        """Load a pipeline by name."""
        if (model_path := self.folder(name)) is None:
            raise LookupError(
                f"The pipeline store at {self.path} has no pipeline named {name!r}"
            )
        return PipelineModel.load(model_path)
