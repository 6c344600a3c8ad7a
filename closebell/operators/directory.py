"""Symbol directory lookups. The directory grows with the market, so Spark decides by size whether to broadcast it."""

from pyspark.sql import DataFrame

from closebell.functions.names import UNKNOWN_COMPANY, UNKNOWN_SYMBOL
from closebell.operators.skew import join_skewed


def with_company(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``company`` by looking up each row's symbol."""
    return df.join(directory.select("symbol", "company"), "symbol", "left").fillna(
        {"company": UNKNOWN_COMPANY}
    )


def with_symbol(
    df: DataFrame, directory: DataFrame, default: str | None = UNKNOWN_SYMBOL
) -> DataFrame:
    """Add ``symbol`` by looking up each row's company. If a company has several symbols, use the first in sort order."""
    symbol_lookup = (
        directory.groupBy("company").agg({"symbol": "min"}).toDF("company", "symbol")
    )
    joined = join_skewed(df, symbol_lookup, "company", "left")
    return joined if default is None else joined.fillna({"symbol": default})
