"""Validate CSV lines against ordered rules and split them into valid and rejected lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.csv_cells import missing_as_null, unquoted, split_raw_fields
from wardtally.operators.frames import with_column_no_pushdown

LINE_ID = ["file_name", "line_no"]

Conversion = Callable[[Column], Column]


@dataclass(frozen=True)
class LineSchema:
    """Schema of a CSV line: minimum field count, ordered validation rules and cleaned columns."""

    width: int
    rules: Sequence[Column]
    values: Mapping[str, Column]


def field(position: int) -> Column:
    """Return the field at ``position`` (1 to ``width``), for use in a :class:`LineSchema`."""
    return F.col(_field_name(position))


def rule(condition: Column, *message: Column | str) -> Column:
    """Build a rule that yields the concatenated ``message`` if ``condition`` is false or null."""
    parts = [F.lit(part) if isinstance(part, str) else part for part in message]
    return F.when(~condition.eqNullSafe(True), F.concat_ws("", *parts))


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the first (header) line of each file. Headers repeated later in a file are kept."""
    return lines.where("NOT is_header").drop("is_header")


def validate(
    lines: DataFrame, schema: LineSchema, repair: Conversion | None = None
) -> DataFrame:
    """Add the cleaned columns for each ``line``, or an ``error`` for the first rule it fails.

    ``repair`` is applied to every field before the rules are evaluated. No shuffle is required.
    """
    width_rule = _width_rule(F.col("_width") >= schema.width, schema.width)
    fields_df = _with_fields(lines, schema.width, repair)
    validated = with_column_no_pushdown(
        fields_df, "error", F.coalesce(width_rule, *schema.rules)
    )
    is_valid = F.col("error").isNull()
    values = [
        F.when(is_valid, value).alias(name) for name, value in schema.values.items()
    ]
    return validated.select(*lines.columns, *values, "error")


def valid(judged: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return judged.where("error IS NULL").drop("line", "error")


def refused(judged: DataFrame) -> DataFrame:
    """Return the dead-letter records: each rejected raw line and its error."""
    id_columns = [name for name in LINE_ID if name in judged.columns]
    return judged.where("error IS NOT NULL").select(*id_columns, "line", "error")


def dead_letter_entry() -> Column:
    """Format a rejected line and its error as a single line of text."""
    return F.concat(F.lit("Error: "), "error", F.lit(" | Line: "), "line")


def parse_typed(lines: DataFrame, parsers: Mapping[str, Conversion]) -> DataFrame:
    """Parse fields by position into one column per parser, keeping every value that parses.

    Parsers return null for invalid input. An invalid value or a wrong field count sets the
    line's ``error``; a missing cell becomes null without an error.
    """
    cells = {name: field(position) for position, name in enumerate(parsers, start=1)}
    rules = [_width_rule(F.col("_width") == len(parsers), len(parsers))]
    for name, cell in cells.items():
        rules.append(rule(cell.isNull() | F.col(name).isNotNull(), f"Invalid {name}"))
    fields_df = _with_fields(lines, len(parsers), missing_as_null)
    parsed = fields_df.withColumns(
        {name: parsers[name](cell) for name, cell in cells.items()}
    )
    validated = with_column_no_pushdown(parsed, "error", F.coalesce(*rules))
    return validated.select(*lines.columns, *parsers, "error")


def _with_fields(lines: DataFrame, count: int, convert: Conversion | None) -> DataFrame:
    """Add ``_width`` and a column for each of the first ``count`` fields (null if absent)."""
    names = [_field_name(position) for position in range(1, count + 1)]
    fields = {
        name: unquoted(F.get("_written", index)) for index, name in enumerate(names)
    }
    df = lines.withColumn("_written", split_raw_fields(F.col("line")))
    df = df.withColumns({"_width": F.size("_written"), **fields})
    return (
        df.withColumns({name: convert(F.col(name)) for name in names})
        if convert
        else df
    )


def _field_name(position: int) -> str:
    return f"_field{position}"


def _width_rule(condition: Column, expected: int) -> Column:
    return rule(
        condition, f"Expected {expected} columns, got ", F.col("_width").cast("string")
    )
