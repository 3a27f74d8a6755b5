"""Validation jobs that route each feed line to either a valid table or a dead-letter table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.text import strip
from wardtally.operators.frames import create_local_df, union_all
from wardtally.operators.validation import LINE_ID, validate
from wardtally.plans.feeds import DIAGNOSES, FEEDS, LOOKUP, PATIENTS, Feed
from wardtally.sources.routed_lines import REPLAY, RoutedLines
from wardtally.sources.schemas import LINES_SCHEMA
from wardtally.workspace import scratch_folder, run_concurrently


def land(
    feed: Feed, spark: SparkSession, data_dir: str, output_dir: str | None
) -> RoutedLines:
    """Validate a feed and write its valid lines and dead letters to ``validated/<feed>``."""
    output_dir = output_dir or scratch_folder(spark)
    return RoutedLines.write(
        feed.judged(spark, data_dir), f"{output_dir}/validated/{feed.name}"
    )


def read_landed_feed(feed: Feed, spark: SparkSession, output_dir: str) -> RoutedLines:
    """Read the output of a previous :func:`land` call."""
    schema = validate(create_local_df(spark, [], LINES_SCHEMA), feed.layout()).schema
    return RoutedLines(spark, f"{output_dir}/validated/{feed.name}", schema)


def validate_patient_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each patient line with its cleaned values or its first validation error.

    IDs remain strings, so ``007`` and ``7`` are distinct. The date of death is not validated.
    """
    return land(PATIENTS, spark, data_dir, output_dir).judged().drop("line")


def validate_diagnosis_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each diagnosis line with its cleaned values or its first validation error.

    Rules apply to the raw fields: a padded version is rejected, and a blank code becomes empty.
    """
    return land(DIAGNOSES, spark, data_dir, output_dir).judged().drop("line")


def validate_lookup_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each lookup line with its key and title or its first validation error."""
    return land(LOOKUP, spark, data_dir, output_dir).judged().drop("line")


def validated_feeds_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and write all three feeds concurrently, and count their valid and rejected lines."""
    landed = run_concurrently(
        spark, (partial(land, f, spark, data_dir, output_dir) for f in FEEDS)
    )
    return union_all(
        routed.judged().select(
            F.lit(feed.name).alias("feed"),
            F.expr("count_if(error IS NULL) AS valid_lines"),
            F.expr("count(error) AS refused_lines"),
        )
        for feed, routed in zip(FEEDS, landed)
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover the diagnosis feed's dead letters that were rejected only for whitespace padding.

    The source feed is read only if it has not yet been landed in the output directory.
    """
    output_dir = output_dir or scratch_folder(spark)
    if not read_landed_feed(DIAGNOSES, spark, output_dir).exists():
        land(DIAGNOSES, spark, data_dir, output_dir)
    return replay_feed(DIAGNOSES, spark, output_dir)


def replay_feed(feed: Feed, spark: SparkSession, output_dir: str) -> DataFrame:
    """Revalidate a landed feed's dead letters after stripping whitespace from every field.

    Lines that pass are added to the valid table; the rest remain dead letters with their new error.
    Each replay overwrites the previous one, so reruns never add a line twice.
    """
    routed = read_landed_feed(feed, spark, output_dir)
    dead_letters = routed.first_refusals()
    routed.write_replay(
        validate(dead_letters.drop("error"), feed.layout(), repair=strip)
    )
    first_errors = dead_letters.select(*LINE_ID, F.col("error").alias("first_error"))
    return first_errors.join(routed.judged(REPLAY).drop("line"), LINE_ID)
