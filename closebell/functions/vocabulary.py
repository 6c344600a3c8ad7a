"""German headers and labels used in the CSV files and model requests exchanged with external tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column name -> CSV header, in file order.
HEADERS = {
    "bar_date": "Datum",
    "open_px": "Eroeffnung",
    "high_px": "Tageshoch",
    "low_px": "Tagestief",
    "close_px": "Schluss",
    "volume": "Umsatz",
    "trade_count": "Handelsanzahl",
    "vwap": "VWAP",
    "rsi": "RSI",
    "sma": "SMA",
    "ema": "EMA",
    "dema": "DEMA",
    "diff": "Differenz",
    "direction": "Status",
    "recommendation": "Empfehlung",
    "next_close": "Schluss naechster Tag",
}

# All known spellings of the next close header, with the preferred one first.
NEXT_CLOSE_HEADERS = (
    "Schluss naechster Tag",
    "Schlusskurs naechster Tag",
    "Schlusskurs nächster Tag",
)

# The field that holds a model's forecast, a number or a class, in responses and prediction files.
FORECAST_FIELD = "Schluss_predictions"

# The header of the symbol column in the latest predictions export.
SYMBOL_HEADER = "Stock Symbol"

# Label column -> {value: German translation}.
LABEL_WORDS = {
    "direction": {"up": "gestiegen", "down": "gefallen"},
    "recommendation": {"buy": "kaufen", "sell": "verkaufen"},
}


def to_german(label: str) -> Column:
    """Translate the values of a label column to German."""
    return _translate(label, LABEL_WORDS[label])


def from_german(col_name: str, label: str) -> Column:
    """Translate German words to values of ``label``; null for unrecognized text."""
    return _translate(
        col_name, {german: english for english, german in LABEL_WORDS[label].items()}
    )


def _translate(col_name: str, mapping: dict[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col(col_name) == word, translation)
            for word, translation in mapping.items()
        )
    )
