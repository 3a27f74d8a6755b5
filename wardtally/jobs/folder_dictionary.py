"""Profile a drop folder: list its datasets with their size and completeness."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.plans import folder
from wardtally.plans.feeds import DROP_FOLDER
from wardtally.sources.sinks import write_tables
from wardtally.sources.text_files import (
    Deliveries,
    find_deliveries,
    run_skipping_corrupt_files,
)
from wardtally.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)


def folder_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discover a folder's CSV files and write their data dictionary, skipping unreadable files.

    Writes the tables ``dictionary`` (by descending row count), ``columns``, ``missing_top20`` and
    ``unreadable``, which records the error for each file that could not be read.
    """
    output_dir = output_dir or scratch_folder(spark)
    datasets = find_deliveries(spark, data_dir, DROP_FOLDER).where(folder.is_dataset())
    column_stats, corrupt_files = run_skipping_corrupt_files(datasets, _scan)
    dictionary = folder.dataset_dictionary(
        column_stats, datasets.file_names(), corrupt_files
    )
    columns = folder.readable_columns(column_stats).select(
        "dataset", "position", "column_name"
    )
    written = write_tables(
        spark,
        output_dir,
        {
            "dictionary": lambda: dictionary.drop("problem").orderBy(
                F.desc("row_count"), "dataset"
            ),
            "columns": lambda: columns,
            "missing_top20": lambda: folder.sparsest_columns(column_stats),
            "unreadable": lambda: dictionary.where("NOT readable").select(
                "dataset", "problem"
            ),
        },
    )
    if unreadable_count := written["unreadable"].count():
        log.warning(
            "%d files are unreadable; see %s/unreadable", unreadable_count, output_dir
        )
    return written["dictionary"]


def _scan(files: Deliveries) -> DataFrame:
    return materialize(
        folder.scan_columns(files.lines()).drop("inferred_type", "data_type")
    )
