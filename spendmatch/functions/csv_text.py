"""Strict CSV parsing implemented as column expressions.

Spark's CSV reader is permissive: it accepts an unclosed quote and parses ``1,234`` as a decimal, yet rejects
the id ``123.0``. Billing needs the opposite in all three cases, and must report why a line was rejected.

Fields are comma-delimited. A leading double quote starts a quoted field, in which quotes are escaped by
doubling. Quotes elsewhere and backslashes are literal characters. Every quantifier below is possessive,
so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_FILE_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\n]*+'
_MINIMALLY_QUOTED_FIELD_PATTERN = (
    rf'(?:"[^",\r\n]*+(?:""|[,\r\n]){_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
)

_VALUE_PATTERNS = {
    DateType: r"\A(?!0000)\d{4}-\d{2}-\d{2}\z",
    LongType: r"\A[+-]?\d+(?:\.0)?\z",
    DecimalType: r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z",
}


def split_records(content: Column) -> Column:
    """Split file content into records, keeping line endings. An unclosed quote extends to the end of the file."""
    record_pattern = rf"(?!\z){_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+\n?+"
    return F.regexp_extract_all(content, F.lit(record_pattern), 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text``, which must start at a record boundary, ends inside a quoted field."""
    return text.contains('"') & text.rlike(
        rf'\A(?:{_CLOSED_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values. An empty record yields an empty array."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record),
        F.lit(rf',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'),
        1,
    )
    return (
        F.when(record == "", F.array())
        .when(record.contains('"'), F.transform(raw_fields, _unquote))
        .otherwise(F.split(record, ","))
    )


def count_fields(record: Column) -> Column:
    """Count the fields that ``split_fields`` would return, without building the array."""
    stripped = F.regexp_replace(
        F.concat(F.lit(","), record), rf',"{_QUOTED_CONTENT_PATTERN}', ","
    )
    delimiter_count = F.when(record.contains('"'), F.regexp_count(stripped, F.lit(",")))
    return F.when(record == "", 0).otherwise(
        delimiter_count.otherwise(F.regexp_count(record, F.lit(",")) + 1)
    )


def _quote_if_needed(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[",\r\n]'), quoted).otherwise(value)


def join_fields(values: Column) -> Column:
    """Serialize an array of field values as a CSV record with minimal quoting."""
    return F.array_join(F.transform(values, _quote_if_needed), ",")


def normalize_quoting(record: Column) -> Column:
    """Rewrite a record with minimal quoting. Records that are already minimally quoted are not reparsed."""
    is_minimal = record.rlike(
        rf"\A{_MINIMALLY_QUOTED_FIELD_PATTERN}(?:,{_MINIMALLY_QUOTED_FIELD_PATTERN})*+\z"
    )
    needs_requoting = (
        record.contains('"') | record.contains("\r") | record.contains("\n")
    ) & ~is_minimal
    return F.when(needs_requoting, join_fields(split_fields(record))).otherwise(record)


def parse_value(text: Column, kind: DataType) -> Column:
    """Parse a field as the given data type, returning null if it is empty or invalid.

    Dates must be ``yyyy-MM-dd``. Numbers cannot have thousands separators or exponents. Integers may end
    in ``.0``, which is how spreadsheet tools export id columns with missing values.
    """
    if isinstance(kind, StringType):
        return F.when(text != "", text)
    cast_input = F.substring_index(text, ".", 1) if isinstance(kind, LongType) else text
    return F.when(text.rlike(_VALUE_PATTERNS[type(kind)]), cast_input.try_cast(kind))
