"""Parse CSV documents stored in a string column.

``from_csv`` parses a single record with a fixed schema. Uploaded files contain many records and
each has its own header, so they are parsed with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionflow.functions.basics import ColumnOrName, as_column

# Strings treated as missing values (exact match).
MISSING_MARKERS = (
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

# A quote is special only at the start of a field. All quantifiers are possessive, so matching takes
# linear time and constant stack space regardless of document length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_DOCUMENT = rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    text = as_column(text)
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def quotes_are_closed(document: ColumnOrName) -> Column:
    """Check that every quoted field in the document has a closing quote."""
    document = as_column(document)
    return ~document.contains('"') | document.rlike(_DOCUMENT)


def csv_records(document: ColumnOrName) -> Column:
    """Split a document into raw records, including the header and skipping empty lines."""
    return F.regexp_extract_all(document, F.lit(_RECORD), 0)


def csv_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields. Use :func:`unquote_field` to get a field's value."""
    record = as_column(record)
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote_field(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    field = as_column(field)
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    trailing = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, trailing)).otherwise(field)


def null_if_missing(field: ColumnOrName) -> Column:
    """Replace values listed in ``MISSING_MARKERS`` with null."""
    field = as_column(field)
    return F.when(~field.isin(*MISSING_MARKERS), field)


def normalized_name(header: ColumnOrName) -> Column:
    """Trim and lowercase a header name, replacing each space with an underscore."""
    trimmed = F.regexp_extract(header, r"(?sU)\S(?:.*\S)?", 0)
    return F.translate(F.lower(trimmed), " ", "_")
