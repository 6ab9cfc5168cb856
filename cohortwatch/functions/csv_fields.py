"""Column expressions for splitting a CSV line into fields.

``from_csv`` pads or truncates a line to fit its schema, so it cannot report a field count mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, rf"\A{QUOTED_FIELD_PATTERN}", 1),
        F.lit('""'),
        F.lit('"'),
    )
    suffix = F.regexp_replace(field, rf"\A{QUOTED_FIELD_PATTERN}", "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a comma-separated line into an array of strings.

    Fields may be double-quoted, with quotes escaped by doubling. An unclosed quote extends to the end of the line.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",((?:{QUOTED_FIELD_PATTERN})?+[^,]*+)"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )
