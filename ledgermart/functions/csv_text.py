"""Split CSV text stored in a column into records and fields.

Processing deliveries requires each file's header and each record's field count. Spark's CSV reader
applies one header to all files and does not expose field counts, and `from_csv` only parses a
single record with a known number of fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes in a quoted field are escaped by doubling. An unclosed quote extends to the end of input.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(text: Column) -> Column:
    """Split a file into records, header first, dropping the BOM, line endings and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def split_records_universal_newlines(text: Column) -> Column:
    """Split like `split_records`, but also treat a bare carriage return as a record delimiter."""
    field_pattern = rf"(?:{_QUOTED})?+[^,\r\n]*+"
    record_pattern = rf"\G[\r\n]*+(?!\z)({field_pattern}(?:,{field_pattern})*+)"
    records = F.regexp_extract_all(text, F.lit(record_pattern), 1)
    return F.when(text.contains("\r") | text.contains("\n"), records).otherwise(
        F.array(text)
    )


def close_trailing_quote(record: Column) -> Column:
    """Close an opening quote at the end of a record, which `from_csv` would parse as a literal."""
    is_candidate = record.endswith(',"') | (record == '"')
    has_unclosed_quote = is_candidate & record.rlike(rf'\A(?:{_FIELD},)*+"\z')
    return F.when(has_unclosed_quote, F.concat(record, F.lit('"'))).otherwise(record)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields; use `unquote` to get their values."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = F.regexp_extract(field, rf'^"({_INSIDE_QUOTES})', 1)
    value = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), value).otherwise(field)
