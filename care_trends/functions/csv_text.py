"""CSV parsing and formatting with strict quoting.

Spark's CSV reader silently repairs malformed quotes, which loads must report. Its writer rewrites
line breaks inside values, which exports must preserve. Both use these functions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

RECORD_END = "\r\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf'((?:"[^"]*+"|[^"\r\n]++)++)(?:{RECORD_END}|\n|\z)'


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields, or null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
        transform(quoted_fields, _unquote),
    )


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quotes."""
    return regexp_extract_all(text, lit(_RECORD))


def format_record(*values: Column) -> Column:
    """Join strings into a CSV record, quoting only where needed. Nulls become empty fields."""
    return concat_ws(",", *map(_quote, values))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _quote(value: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(value, quote, lit('""')), quote)
    return when(value.rlike(r'[,"\r\n]'), quoted).otherwise(coalesce(value, lit("")))
