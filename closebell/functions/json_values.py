"""Typed access to potentially malformed JSON.

Variants preserve JSON types, so the number ``1`` and the string ``"1"`` remain distinct.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(json_col: str, *field_names: str) -> Column:
    """Parse the given fields into a struct of variants; null unless the input is exactly one complete JSON object.

    Other fields only need to be well-formed. For duplicate keys, the last value is used.
    """
    # The parser stops after the first value, so append a sentinel object to detect trailing content.
    # The sentinel contains the hash of the input, so the input cannot forge it.
    wrapped_json = F.expr(
        f"""concat('[', {json_col}, ',{{"end of text":"', md5({json_col}), '"}}]')"""
    )
    fields_ddl = "".join(f"`{name}`: variant, " for name in field_names)
    is_object = F.expr(rf"startswith(trim(leading ' \t\r\n' from {json_col}), '{{')")

    def extract_if_complete(values: Column) -> Column:
        is_complete = (F.array_size(values) == 2) & (
            F.get(values, 1)["end of text"] == F.md5(json_col)
        )
        return F.when(is_object & is_complete, F.get(values, 0))

    parsed = F.from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}`end of text`: string>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), extract_if_complete)[0]


def string_at(variant_col: str, path: str) -> Column:
    """Extract the JSON string at ``path`` from a variant; null if it is missing or has another type."""
    value = f"variant_get({variant_col}, '{path}')"
    return F.expr(
        f"if(schema_of_variant({value}) = 'STRING', cast({value} as string), null)"
    )


def number_at(variant_col: str, path: str) -> Column:
    """Extract the JSON number at ``path`` from a variant; null if it is missing, non-finite or has another type."""
    value = f"variant_get({variant_col}, '{path}')"
    is_number = f"substring_index(schema_of_variant({value}), '(', 1) in ('BIGINT', 'DECIMAL', 'DOUBLE')"
    number = f"try_cast({value} as double)"
    return F.expr(f"if({is_number} and abs({number}) < double('inf'), {number}, null)")
