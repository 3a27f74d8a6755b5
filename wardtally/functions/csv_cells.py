"""CSV line parsing and missing-value detection.

``from_csv`` is unsuitable for validation because it returns null for both absent and empty fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardtally.functions.text import is_full_match

# Strings treated as missing values in a CSV cell.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
)

# Possessive quantifiers keep regex matching iterative, avoiding a stack overflow on long fields.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_FIELD_AFTER_COMMA = f',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_CLOSED_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_INSIDE_AND_AFTER_QUOTES = f'(?s)"({_QUOTED_TEXT})"?(.*)'


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into an array with one value per field; an empty line has no fields.

    A field that starts with a double quote may contain commas and escaped (doubled) quotes. Text
    after the closing quote is appended verbatim. An unclosed field extends to the end of the line.
    """
    return F.transform(split_raw_fields(line), unquoted)


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Most lines have none and use a plain split.

    Applying :func:`unquoted` to individual fields of the result allows whole-stage code generation,
    which the ``transform`` in :func:`csv_fields` prevents.
    """
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(~line.contains('"'), F.split(line, ","))
        .otherwise(
            F.regexp_extract_all(
                F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
            )
        )
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`split_raw_fields`."""
    quoted_text = F.regexp_extract(field, _INSIDE_AND_AFTER_QUOTES, 1)
    trailing_text = F.regexp_extract(field, _INSIDE_AND_AFTER_QUOTES, 2)
    value = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(field.startswith('"'), value).otherwise(field)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether text starting at a record boundary ends inside a quoted field."""
    return ~is_full_match(text, f"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+")


def has_value(cell: Column) -> Column:
    """Check whether a cell is neither null nor a null marker."""
    return cell.isNotNull() & ~cell.isin(*NULL_MARKERS)


def missing_as_null(cell: Column) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return F.when(has_value(cell), cell)
