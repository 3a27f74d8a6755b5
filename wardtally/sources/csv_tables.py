"""Parallel CSV reader that enforces a declared schema without silent data loss.

Spark's built-in reader processes each multiline file in a single task, applies one header to all
files, and converts malformed values to null.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wardtally import settings
from wardtally.functions.csv_cells import (
    NULL_MARKERS,
    csv_fields,
    unquoted,
    split_raw_fields,
)
from wardtally.functions.numbers import INTEGER, finite_number
from wardtally.functions.text import is_full_match, remove_suffix
from wardtally.functions.times import DATE
from wardtally.operators.csv_records import (
    summarise_csv_blocks,
    extract_csv_headers,
    assemble_csv_records,
)
from wardtally.operators.frames import with_column_no_pushdown
from wardtally.operators.joins import Lookup
from wardtally.operators.validation import rule
from wardtally.sources.filesystem import Location, escape_glob
from wardtally.sources.text_files import TextFiles

log = logging.getLogger(__name__)

# Patterns for strings that cast losslessly to each type. Exporters may write integers as 150.0.
_TYPE_PATTERNS = {
    "int": rf"{INTEGER}(?:\.0*)?",
    "bigint": rf"{INTEGER}(?:\.0*)?",
    "boolean": "(?i)true|false",
    "date": f"{DATE}(?:[ T]00:00:00)?",
    "timestamp_ntz": rf"{DATE}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}}0*)?)?)?",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the schema's columns from a CSV file or directory using :func:`validate_csv`.

    Markers such as ``NA`` become null in non-string columns. An invalid record fails the job with
    its location and error. If ``spark.wardtally.quarantineDir`` is set, invalid records are instead
    written there and excluded from the result, and their count is logged.
    """
    validated = validate_csv(spark, path, schema, NULL_MARKERS)
    is_valid = F.col("error").isNull()
    if quarantine_dir := settings.quarantine_dir(spark):
        target = f"{quarantine_dir}/{path.rstrip('/').rpartition('/')[2]}"
        validated.where(~is_valid).write.parquet(target, mode="overwrite")
        if count := spark.read.parquet(escape_glob(target)).count():
            log.warning(
                "%d records of %s do not fit and are left out; see %s",
                count,
                path,
                target,
            )
    else:
        hint = f"Set {settings.QUARANTINE_DIR} to go on without such records."
        message = F.format_string(
            f"%s, line %d: %s. {hint}", "file_name", "line_no", "error"
        )
        is_valid = F.assert_true(is_valid, message).isNull()
    return validated.where(is_valid).select(*StructType.fromDDL(schema).names)


def validate_csv(
    spark: SparkSession, path: str, schema: str, null_markers: Sequence[str] = ()
) -> DataFrame:
    """Return every record with its successfully parsed values, plus an ``error`` if it is invalid.

    Columns are resolved from each file's own header, and extra columns are ignored. Unquoted empty
    fields become null, as do ``null_markers`` in non-string columns. Strings are kept verbatim.
    ``misfits`` maps column names to the raw values that failed to cast. ``file_name``, ``line_no``
    and ``line`` hold the source location and raw record.
    """
    fields = StructType.fromDDL(schema)
    raw_df = _read_raw_fields(_resolve_text_files(spark, path), fields.names)
    raw_values, parsed_values = {}, {}
    for index, field in enumerate(fields):
        raw = F.col(f"_text{index}")
        if field.dataType.simpleString() == "string":
            parsed_values[field.name] = raw
        else:
            raw_values[field.name] = F.when(~raw.isin(*null_markers), raw)
            parsed_values[field.name] = _cast_lossless(F.trim(raw), field.dataType)

    invalid_values = {
        name: F.when(F.col(name).isNull(), raw) for name, raw in raw_values.items()
    }
    rules = [
        rule(F.col("_absent") == "", "The header lacks ", F.col("_absent")),
        rule(~F.col("unclosed"), "Unclosed quotes"),
        rule(
            F.expr("_width = _columns"),
            F.expr("concat(_width, ' fields instead of ', _columns)"),
        ),
        *(
            rule(raw.isNull(), f"Invalid {name}: ", raw)
            for name, raw in invalid_values.items()
        ),
    ]
    validated = with_column_no_pushdown(
        raw_df.withColumns(parsed_values), "error", F.coalesce(*rules)
    )
    value_map = F.create_map(
        *(col for name, raw in invalid_values.items() for col in (F.lit(name), raw))
    )
    invalid_map = F.map_filter(
        value_map.cast("map<string, string>"), lambda _, raw: raw.isNotNull()
    )
    invalid_map = F.when(F.col("error").isNotNull(), invalid_map).alias("misfits")
    return validated.select(
        "file_name", "line_no", "line", *fields.names, invalid_map, "error"
    )


def _resolve_text_files(spark: SparkSession, path: str) -> TextFiles:
    location = Location(spark, path)
    if location.is_folder():
        return TextFiles(spark, path, location.leaves(), keep_returns=True)
    parent_dir, _, name = location.qualified().rpartition("/")
    entries = Location(spark, f"{parent_dir}/").entries(re.escape(name))
    return TextFiles(spark, parent_dir, entries, keep_returns=True)


def _read_raw_fields(files: TextFiles, columns: Sequence[str]) -> DataFrame:
    """Read data records, extracting ``columns`` as strings into ``_text0``, ``_text1``, etc."""
    lines = files.numbered_lines()
    blocks = summarise_csv_blocks(lines)
    records = assemble_csv_records(lines, blocks=blocks)
    line = remove_suffix(F.col("record"), "\r").alias("line")
    headers = extract_csv_headers(records, blocks).select("file_name", line)
    headers = headers.withColumn("header", csv_fields(F.col("line")))
    layouts = headers.select(
        "file_name",
        F.size("header").alias("_columns"),
        F.array_join(F.array_except(F.lit(list(columns)), "header"), ", ").alias(
            "_absent"
        ),
        *(
            (F.array_position("header", c) - 1).cast("int").alias(f"_at_{c}")
            for c in columns
        ),
    )
    df = records.select(
        "file_name", F.col("first_line").alias("line_no"), line, "unclosed"
    )
    df = df.where("line_no != 1 AND line != ''")
    df = Lookup(layouts, ["file_name"]).join_to(df, may_be_skewed=False)
    df = with_column_no_pushdown(df, "_written", split_raw_fields(F.col("line")))
    raw_fields = (F.get("_written", f"_at_{name}") for name in columns)
    text_cols = {
        f"_text{i}": F.when(raw != "", unquoted(raw))
        for i, raw in enumerate(raw_fields)
    }
    return df.withColumns({"_width": F.size("_written"), **text_cols})


def _cast_lossless(text: Column, dtype: DataType) -> Column:
    """Cast a string column to ``dtype``, returning null for values the type cannot represent."""
    type_name = dtype.simpleString()
    if type_name == "double":
        return finite_number(text)
    normalised = F.substring_index(text, ".", 1) if type_name.endswith("int") else text
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[type_name]), normalised.try_cast(dtype)
    )
