"""Store arrays of doubles as float32 when the conversion is lossless.

Networks are trained in single precision, so storing most of their weights as doubles wastes half the bytes. Arrays that
downcast exactly move to a companion column with the same structure, and all others stay in the original column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

FLOAT32_SUFFIX = "__singles"
FLOATS, DOUBLES = "array<float>", "array<double>"


def split_float32_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move each column's losslessly castable arrays to a float32 companion column, unless it already has one.

    The columns must hold arrays of doubles, optionally nested in other arrays and structs.
    """

    def is_lossless(values: Column) -> Column:
        return values == values.cast(FLOATS).cast(DOUBLES)

    for name in (name for name in columns if name + FLOAT32_SUFFIX not in df.columns):
        data_type = df.schema[name].dataType
        doubles = _transform_leaf_arrays(
            data_type, lambda values: F.when(~is_lossless(values), values), F.col(name)
        )
        floats = _transform_leaf_arrays(
            data_type,
            lambda values: F.when(is_lossless(values), values.cast(FLOATS)),
            F.col(name),
        )
        df = df.withColumns({name: doubles, name + FLOAT32_SUFFIX: floats})
    return df


def merge_float32_columns(df: DataFrame) -> DataFrame:
    """Reverse ``split_float32_columns`` for every column that has a float32 companion."""
    columns = df.columns
    for name in (name for name in columns if name + FLOAT32_SUFFIX in columns):
        merged = _transform_leaf_arrays(
            df.schema[name].dataType,
            F.coalesce,
            F.col(name),
            F.col(name + FLOAT32_SUFFIX),
        )
        # The companion column is null for rows from files that were written without it.
        df = df.withColumn(name, F.coalesce(merged, name)).drop(name + FLOAT32_SUFFIX)
    return df


def _transform_leaf_arrays(
    data_type: DataType, func: Callable[..., Column], *cols: Column
) -> Column:
    """Apply ``func`` to the corresponding innermost arrays of one or two nested columns, preserving the structure."""
    if isinstance(data_type, StructType):
        fields = (
            _transform_leaf_arrays(
                f.dataType, func, *(col[f.name] for col in cols)
            ).alias(f.name)
            for f in data_type
        )
        return F.when(cols[0].isNotNull(), F.struct(*fields))
    if not isinstance(data_type, ArrayType):
        raise TypeError(
            f"Only lists of doubles can be stored in single precision, not {data_type.simpleString()}"
        )
    if data_type.elementType == DoubleType():
        return func(*cols)
    if len(cols) == 1:
        return F.transform(
            *cols,
            lambda item: _transform_leaf_arrays(data_type.elementType, func, item),
        )
    return F.zip_with(
        *cols,
        lambda left, right: _transform_leaf_arrays(
            data_type.elementType, func, left, right
        ),
    )
