"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` if present."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove ``suffix`` if present. Operates on bytes to preserve invalid UTF-8."""
    trimmed = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - len(suffix.encode())
    )
    return F.when(text.endswith(suffix), trimmed.cast("string")).otherwise(text)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def digit_shape(text: Column) -> Column:
    """Replace each run of digits with ``#``, so ``<0.5`` and ``<12.25`` yield the same pattern."""
    return F.regexp_replace(text, "[0-9]+", "#")


def quoted_name(name: str) -> str:
    """Escape and backtick-quote a column name for safe use in SQL expressions."""
    return "`" + name.replace("`", "``") + "`"
