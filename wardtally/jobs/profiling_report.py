"""Main job: validate the three feeds, write dead letters and profile the valid records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators.frames import union_all
from wardtally.operators.validation import dead_letter_entry, refused, valid
from wardtally.plans.feeds import FEEDS, Feed
from wardtally.plans.report import render, report_figures
from wardtally.sources.sinks import write_note, write_table, write_text
from wardtally.workspace import scratch_folder, run_concurrently

REPORT_FILE = "profiling_report.txt"


def profiling_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dead letters and the six-section profiling report, and print the report.

    Writes ``profiling_report.txt``, a ``report_figures`` table with the same metrics, and one
    directory of text files per feed under ``dead_letters``, created even if empty.
    Valid records are only counted; use ``validated_feeds_load`` to store them.
    """
    output_dir = output_dir or scratch_folder(spark)
    validated = {feed: feed.judged(spark, data_dir, numbered=False) for feed in FEEDS}
    metrics_task = partial(report_figures, *map(valid, validated.values()))
    dead_letter_tasks = (
        partial(_write_entries, refused(validated[f]), f, output_dir) for f in FEEDS
    )
    metrics, *_ = run_concurrently(spark, [metrics_task, *dead_letter_tasks])
    write_table(metrics.coalesce(1), f"{output_dir}/report_figures")
    text = render(metrics.collect())
    write_note(spark, text, f"{output_dir}/{REPORT_FILE}")
    print(text, end="")
    return metrics.select("section", "item", "figure", "title")


def profiling_report_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only ``profiling_report.txt``, which is quicker as nothing else is stored."""
    output_dir = output_dir or scratch_folder(spark)
    records = [valid(feed.judged(spark, data_dir, numbered=False)) for feed in FEEDS]
    metrics = report_figures(*records)
    return write_note(spark, render(metrics.collect()), f"{output_dir}/{REPORT_FILE}")


def dead_letter_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the dead letters: each rejected line with its error, for correction upstream."""
    output_dir = output_dir or scratch_folder(spark)

    def write_dead_letters(feed: Feed) -> DataFrame:
        validated = feed.judged(spark, data_dir, numbered=False)
        return _write_entries(refused(validated), feed, output_dir)

    return union_all(
        run_concurrently(spark, (partial(write_dead_letters, feed) for feed in FEEDS))
    )


def _write_entries(dead_letters: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    entries = dead_letters.select(dead_letter_entry().alias("entry"))
    written = write_text(entries, f"{output_dir}/dead_letters/{feed.name}")
    return written.select(F.lit(feed.name).alias("feed"), "entry")
