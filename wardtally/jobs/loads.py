"""Jobs that load raw input lines into clean tables and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.numbers import finite_number, identifier
from wardtally.functions.times import strict_time
from wardtally.jobs.validation import land
from wardtally.operators.joins import Lookup
from wardtally.operators.validation import LINE_ID, data_lines, parse_typed
from wardtally.plans.diagnoses import deduplicate_titles, with_title
from wardtally.plans.feeds import DIAGNOSES, DROP_FOLDER, LOOKUP
from wardtally.plans.folder import is_dataset
from wardtally.sources.csv_tables import validate_csv
from wardtally.sources.routed_lines import RoutedLines
from wardtally.sources.schemas import DIAGNOSIS_KEY, STORED_TABLES
from wardtally.sources.text_files import find_deliveries
from wardtally.workspace import scratch_folder

log = logging.getLogger(__name__)

NUMERIC_LABEVENTS_SCHEMA = STORED_TABLES["labevents"].replace(
    "valuenum string", "valuenum double"
)
STAY_FILE_PREFIX = "icustays_"
STAY_COLUMN_PARSERS = {
    "subject_id": identifier,
    "hadm_id": identifier,
    "stay_id": identifier,
    "first_careunit": lambda text: text,
    "last_careunit": lambda text: text,
    "intime": strict_time,
    "outtime": strict_time,
    "los": finite_number,
}


def titled_diagnoses_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid diagnosis records into a table, enriched with their diagnosis titles."""
    output_dir = output_dir or scratch_folder(spark)
    title_lookup = Lookup(
        deduplicate_titles(land(LOOKUP, spark, data_dir, output_dir).valid()),
        DIAGNOSIS_KEY,
    )
    validated = DIAGNOSES.judged(spark, data_dir)
    enriched = with_title(validated, title_lookup).select(*validated.columns, "title")
    return RoutedLines.write(enriched, f"{output_dir}/titled_diagnoses").valid()


def icu_stays_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ICU stays from a drop folder into a typed table and quarantine malformed lines.

    Returns both valid and malformed rows. Malformed rows retain the values that could be parsed.
    """
    output_dir = output_dir or scratch_folder(spark)
    is_stay_file = is_dataset() & F.col("file_name").startswith(STAY_FILE_PREFIX)
    lines = (
        find_deliveries(spark, data_dir, DROP_FOLDER)
        .where(is_stay_file)
        .numbered_lines()
    )
    stays = parse_typed(data_lines(lines).where("line != ''"), STAY_COLUMN_PARSERS)
    stored = RoutedLines.write(stays, f"{output_dir}/icustays").judged()
    return stored.select(
        *LINE_ID, *STAY_COLUMN_PARSERS, F.col("error").isNotNull().alias("malformed")
    )


def load_csv(
    spark: SparkSession, path: str, schema: str, table_path: str
) -> RoutedLines:
    """Load a CSV file or directory into a typed table and quarantine invalid records.

    Quarantined records retain their raw text, the values that failed to parse (``misfits``) and
    the values that parsed successfully.
    """
    routed = RoutedLines.write(validate_csv(spark, path, schema), table_path)
    log.info(
        "%s: %d loaded, %d quarantined",
        path,
        routed.valid().count(),
        routed.refused().count(),
    )
    return routed


def lab_results_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load lab results from CSV files, parse their numeric values and quarantine invalid records.

    Returns both valid and quarantined records. ``misfit`` holds the raw ``valuenum`` text of a
    result that was quarantined as non-numeric.
    """
    table_path = f"{output_dir or scratch_folder(spark)}/lab_results"
    stored = load_csv(spark, data_dir, NUMERIC_LABEVENTS_SCHEMA, table_path).judged()
    with_invalid_value = stored.withColumn(
        "misfit", F.try_element_at("misfits", F.lit("valuenum"))
    )
    return with_invalid_value.drop(*LINE_ID, "line", "misfits", "error")
