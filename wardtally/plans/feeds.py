"""Validation rules and rejection reports for the three delivered CSV feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.csv_cells import csv_fields
from wardtally.functions.numbers import DIGITS_PATTERN, INTEGER, percent, plain_integer
from wardtally.functions.text import is_full_match, strip
from wardtally.operators.csv_records import assemble_csv_records
from wardtally.operators.frames import union_all
from wardtally.operators.validation import (
    LINE_ID,
    LineSchema,
    data_lines,
    field,
    rule,
    validate,
)
from wardtally.sources.schemas import GENDERS, ICD_VERSIONS, MAX_AGE, MIN_AGE
from wardtally.sources.text_files import Deliveries, find_deliveries


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its file location and line schema."""

    name: str
    source: str
    file_stem: str
    layout: Callable[[], LineSchema]

    def deliveries(self, spark: SparkSession, data_dir: str) -> Deliveries:
        """The feed's files. Loose ones are named like ``stem.csv`` or ``stem_21500101.csv.gz``."""
        pattern = rf"{self.file_stem}(_\d.*)?\.csv(\.gz)?"
        return find_deliveries(spark, data_dir, self.source, pattern)

    def judge(self, lines: DataFrame) -> DataFrame:
        """Validate each non-header line, adding its cleaned columns or its ``error``."""
        return validate(data_lines(lines), self.layout())

    def judged(
        self, spark: SparkSession, data_dir: str, numbered: bool = True
    ) -> DataFrame:
        """Run :meth:`judge` on all of the feed's files. Omitting ``line_no`` can save a pass."""
        files = self.deliveries(spark, data_dir)
        return self.judge(files.numbered_lines() if numbered else files.lines())


def _subject_rule(subject_id: Column) -> Column:
    return rule(is_full_match(subject_id, DIGITS_PATTERN), "Invalid subject_id")


def _diagnosis_rules(code: Column, version: Column) -> list[Column]:
    return [
        rule(code != "", "Missing icd_code"),
        rule(version.isin(*ICD_VERSIONS), "Invalid icd_version: ", version),
    ]


def _patient_layout() -> LineSchema:
    gender = F.upper(strip(field(2)))
    age_text = strip(field(3))
    age = age_text.try_cast("int")
    parse_error_parts = "invalid literal for int() with base 10: '", field(3), "'"
    return LineSchema(
        width=6,
        rules=[
            _subject_rule(field(1)),
            rule(gender.isin(*GENDERS), "Invalid gender: ", gender),
            rule(is_full_match(age_text, INTEGER), *parse_error_parts),
            rule(
                age.between(MIN_AGE, MAX_AGE), "Invalid age: ", plain_integer(age_text)
            ),
        ],
        values={
            "subject_id": field(1),
            "gender": gender,
            "age": age,
            "dod": strip(field(6)),
        },
    )


def _diagnosis_layout() -> LineSchema:
    return LineSchema(
        width=5,
        rules=[_subject_rule(field(1)), *_diagnosis_rules(field(4), field(5))],
        values={
            "subject_id": field(1),
            "icd_code": strip(field(4)),
            "icd_version": field(5),
        },
    )


def _lookup_layout() -> LineSchema:
    code = field(1)
    version = field(2)
    title = field(3)
    return LineSchema(
        width=3,
        rules=[
            *_diagnosis_rules(code, version),
            rule(title != "", "Missing long_title"),
        ],
        values={
            "icd_code": strip(code),
            "icd_version": version,
            "long_title": strip(title),
        },
    )


PATIENTS = Feed("patients", "patient_lines", "patients", _patient_layout)
DIAGNOSES = Feed("diagnoses", "diagnosis_lines", "diagnoses_icd", _diagnosis_layout)
LOOKUP = Feed("lookup", "lookup_lines", "d_icd_diagnoses", _lookup_layout)
FEEDS = (PATIENTS, DIAGNOSES, LOOKUP)

# Source for all other deliveries, whose columns are known only from their headers.
DROP_FOLDER = "folder_lines"


def find_all_deliveries(spark: SparkSession, data_dir: str) -> dict[str, Deliveries]:
    """Return the files of the three feeds and the drop folder, keyed by source."""
    feed_files = {feed.source: feed.deliveries(spark, data_dir) for feed in FEEDS}
    return {**feed_files, DROP_FOLDER: find_deliveries(spark, data_dir, DROP_FOLDER)}


def _read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        files.numbered_lines().withColumn("source", F.lit(source))
        for source, files in find_all_deliveries(spark, data_dir).items()
    )


def csv_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of every delivered line, exactly as a validator receives them."""
    parsed = _read_all_lines(spark, data_dir).withColumn(
        "fields", csv_fields(F.col("line"))
    )
    return parsed.select(
        "source", *LINE_ID, F.size("fields").alias("field_count"), "fields"
    )


def csv_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of every delivered record, allowing multiline quoted fields."""
    file_keys = ["source", "file_name"]
    records = assemble_csv_records(_read_all_lines(spark, data_dir), file_keys)
    return records.withColumn("fields", csv_fields(F.col("record"))).selectExpr(
        *file_keys,
        "first_line",
        "last_line",
        "size(fields) AS field_count",
        "fields",
        "unclosed",
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, rejected and duplicate lines in each delivered file.

    Duplicates are aggregated first, so each distinct line in a file is validated once.
    """
    feed_counts = []
    for feed in FEEDS:
        # Headers collapse into one null row, which only keeps header-only files in the result.
        data_line = F.expr("if(is_header, NULL, line) AS line")
        line_counts = (
            feed.deliveries(spark, data_dir)
            .lines()
            .groupBy("file_name", data_line)
            .agg(F.expr("count_if(NOT is_header) AS copies"))
        )
        feed_counts.append(
            validate(line_counts, feed.layout()).select(
                F.lit(feed.name).alias("feed"), "file_name", "copies", "error"
            )
        )
    return (
        union_all(feed_counts)
        .groupBy("feed", "file_name")
        .agg(
            F.expr("sum(copies) AS data_lines"),
            F.expr("sum(if(error IS NULL, copies, 0)) AS valid_lines"),
            F.expr("sum(if(error IS NULL, 0, copies)) AS refused_lines"),
            percent(F.col("refused_lines"), F.col("data_lines")).alias("refused_pct"),
            F.expr("sum(greatest(copies - 1, 0)) AS repeated_lines"),
        )
    )


def dead_letter_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected lines per feed and rule, with an example line for each."""
    validated = union_all(
        feed.judged(spark, data_dir, numbered=False).select(
            F.lit(feed.name).alias("feed"),
            "file_name",
            F.regexp_extract("error", "[^:,]*", 0).alias("reason"),
            F.expr("if(error IS NULL, NULL, line) AS line"),
        )
        for feed in FEEDS
    )
    # Pre-aggregate by line so valid lines collapse before the sort that min() on strings requires.
    reason_counts = (
        validated.groupBy(*validated.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("feed", "reason")
        .agg(
            F.sum("copies").alias("refused_lines"),
            F.count_distinct("file_name").alias("files"),
            F.min("line").alias("example"),
        )
    )
    # Each window partition has one row per rule, plus a null-reason row for the valid lines.
    total_lines = F.sum("refused_lines").over(Window.partitionBy("feed"))
    return (
        reason_counts.withColumn(
            "refused_pct", percent(F.col("refused_lines"), total_lines)
        )
        .where("reason IS NOT NULL")
        .select("feed", "reason", "refused_lines", "files", "refused_pct", "example")
    )
