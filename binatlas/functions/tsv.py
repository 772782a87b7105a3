"""Column expressions for parsing and formatting TSV text.

The format matches the upstream tools' output: CSV-style double quotes and LF or CRLF line endings,
with empty or space-only lines ignored. Parsing with expressions instead of the CSV data source lets
a single scan read files with different headers and distinguish too few fields from too many.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# Tokens treated as missing values when they match an entire field.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote is special only at the start of a field. Inside quotes, tabs and line endings are literal.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^\t\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:\t{FIELD_PATTERN})*+"
QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether `text` ends inside a quoted field."""
    is_well_formed = concat(text, lit("\n")).rlike(rf"\A(?:{RECORD_PATTERN}\r?\n)*+\z")
    return text.contains('"') & ~is_well_formed


def records(text: Column) -> Column:
    """Split `text` into non-blank records without line endings, stopping at any unclosed quote."""
    terminated_text = concat(text, lit("\n"))
    quote_aware_lines = regexp_extract_all(
        terminated_text, lit(rf"\G({RECORD_PATTERN})\r?\n")
    )
    lines = (
        when(text.contains('"'), quote_aware_lines)
        .when(text.contains("\r"), split(terminated_text, r"\r?\n"))
        .otherwise(split(text, "\n"))
    )
    return F.filter(lines, lambda line: ltrim(line) != "")


def fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but otherwise leaving them unchanged."""
    raw_fields = regexp_extract_all(
        concat(record, lit("\t")), lit(rf"\G({FIELD_PATTERN})\t")
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, "\t")
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record without splitting it."""
    unquoted = regexp_replace(record, rf'(?<![^\t])"{_QUOTED_TEXT}"', "")
    return (
        when(record.contains('"'), _count_tabs(unquoted)).otherwise(_count_tabs(record))
        + 1
    )


def missing_to_null(field: Column) -> Column:
    return when(~field.isin(*MISSING_VALUE_TOKENS), field)


def as_field(text: Column) -> Column:
    """Format `text` as a TSV field, quoting it only when required."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(f'["\t\r\n{BYTE_ORDER_MARK}]'), quoted).otherwise(text)


def _count_tabs(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\t")))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
