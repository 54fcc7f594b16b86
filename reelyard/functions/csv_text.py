"""CSV parsing for feed files, whether stored in a string column or read line by line from disk.

The patterns use possessive quantifiers for all repetition, so matching takes linear time and constant stack space
on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An opening quote is only recognized at the start of a field. An unclosed quoted field runs to the end of the input.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'


def split_records(content: Column | str) -> Column:
    """Split CSV content into records, dropping the byte-order mark, line terminators and empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1)


def first_record(content: Column | str) -> Column:
    """Return the first record of `split_records` without scanning the rest, or null if there is none."""
    return F.nullif(F.regexp_extract(content, _RECORD_PATTERN, 1), F.lit(""))


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Check whether the line ends inside a quoted field, meaning the record continues on the next line."""
    normalized_line = F.concat(F.lit('"'), line) if begins_in_quotes else line
    return F.when(
        line.contains('"'), normalized_line.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).otherwise(begins_in_quotes)


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf",({_FIELD_PATTERN})"), 1
    )


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    unquoted = F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
