"""Strict JSON object parsing that preserves each member's JSON type.

``from_json`` does not distinguish 4 from "4" or null from a missing key, ignores content after the first value,
and rounds decimals to doubles. To work around this, the input is tagged before parsing: strings get a ':' prefix,
nulls and decimals become strings with a ':' suffix, and an end sentinel is appended after the object. Because
every input key is tagged, no input can spoof the untagged sentinel.

Per-member helpers take and return SQL expression strings, which are much cheaper to build than Column objects.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cohortwatch.functions.numbers import DECIMAL_PATTERN
from cohortwatch.schema import struct_of

JSON_DECIMAL_PATTERN = (
    r"(?<=[:\s])-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
)
TAGGABLE_TOKEN_PATTERN = rf'(?s)"(?<!\\")([^"\\]*+(?:\\.[^"\\]*+)*+)"|(null(?<!\\null)|{JSON_DECIMAL_PATTERN})(?!\s*+:)'
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column | str, keys: Sequence[str]) -> Column:
    """Parse JSON for ``is_object`` and ``get_member``. Select the result as a column first to parse only once."""
    member_schema = struct_of(
        end=StringType(), **{f":{key}": StringType() for key in keys}
    )
    tagged = F.regexp_replace(text, TAGGABLE_TOKEN_PATTERN, '"$2:$1"')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"end":""}]}'))
    return F.from_json(
        wrapped,
        struct_of(items=ArrayType(member_schema), corrupt=StringType()),
        STRICT_JSON_OPTIONS,
    )


def is_object(parsed: str) -> str:
    """Check whether the input was exactly one JSON object."""
    return f"({parsed}.corrupt IS NULL AND get({parsed}.items, 1).`end` IS NOT NULL)"


def get_member(parsed: str, key: str) -> str:
    """Return the tagged value for a key, or null if the key is missing. Duplicate keys use the last value."""
    return f"get({parsed}.items, 0).`:{key}`"


def is_json_null(value: str) -> str:
    """Check whether a member is an explicit JSON null."""
    return f"({value} = 'null:')"


def string_value(value: str) -> str:
    """Return a member's untagged value if it is a JSON string, otherwise null."""
    return f"if(startswith({value}, ':'), substr({value}, 2), NULL)"


def number_text(value: str) -> str:
    """Return a string that casts to a number only if the member is a number, decimal string or boolean."""
    return f"""
        CASE WHEN {value} = 'true' THEN '1'
             WHEN {value} = 'false' THEN '0'
             WHEN NOT startswith({value}, ':') THEN trim(TRAILING ':' FROM {value})
             WHEN substr({value}, 2) RLIKE r'{DECIMAL_PATTERN}' THEN substr({value}, 2) END"""


def has_fraction(number: str) -> str:
    """Check whether a numeric string has a non-zero fractional part after applying its exponent."""
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.*)') AS double), 0)"
    scale = rf"length(regexp_extract({number}, r'\.([0-9]*[1-9])'))"
    trailing_zeros = f"length(regexp_extract({number}, '^[^.eE]*[1-9](0*)'))"
    return f"({number} RLIKE '^[^eE]*[1-9]' AND {exponent} < if({scale} > 0, {scale}, -{trailing_zeros}))"
