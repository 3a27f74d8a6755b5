"""Streaming validation of incoming feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.numbers import percent
from wardtally.operators.frames import union_all
from wardtally.operators.joins import Lookup
from wardtally.operators.validation import LINE_ID, dead_letter_entry, refused, valid
from wardtally.plans.diagnoses import deduplicate_titles, with_title
from wardtally.plans.feeds import DIAGNOSES, LOOKUP, PATIENTS
from wardtally.sources.keyed_table import KeyedTable
from wardtally.sources.schemas import DIAGNOSIS_KEY
from wardtally.sources.sinks import BatchedTable
from wardtally.sources.text_files import mark_headers
from wardtally.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

TITLED_DIAGNOSES_SCHEMA = """
    file_name string, line_no bigint, subject_id string, icd_code string, icd_version string,
    title string"""
DEAD_LETTER_SCHEMA = "file_name string, line_no bigint, entry string"


def stream_validate_diagnoses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate diagnosis lines, enriching valid records with titles and dead-lettering the rest.

    The ICD lookup table is read once, at startup. Returns the union of both outputs.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    titles = Lookup(
        deduplicate_titles(valid(LOOKUP.judged(spark, data_dir, numbered=False))),
        DIAGNOSIS_KEY,
    )
    valid_sink = BatchedTable(
        spark, job.path("valid_diagnoses"), TITLED_DIAGNOSES_SCHEMA
    )
    dead_letter_sink = BatchedTable(
        spark, job.path("diagnosis_dead_letters"), DEAD_LETTER_SCHEMA
    )

    def route_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            valid_sink.append(with_title(valid(df), titles), batch_id)
            dead_letter_sink.append(
                refused(df).withColumn("entry", dead_letter_entry()), batch_id
            )
        finally:
            df.unpersist()

    validated_df = DIAGNOSES.judge(mark_headers(job.read(DIAGNOSES.source)))
    job.run(validate_diagnoses=job.each_batch(validated_df, route_batch))
    combined_df = union_all(
        [
            valid_sink.read().withColumn("sink", F.lit("valid")),
            dead_letter_sink.read().withColumn("sink", F.lit("dead_letter")),
        ]
    )
    return combined_df.select(
        *LINE_ID, "sink", "subject_id", *DIAGNOSIS_KEY, "title", "entry"
    )


def stream_patient_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running age and mortality statistics by gender over all valid patient records."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    totals_df = (
        valid(PATIENTS.judge(mark_headers(job.read(PATIENTS.source))))
        .groupBy("gender")
        .agg(
            F.count("*").alias("patients"),
            F.expr("count_if(dod = '') AS alive"),
            F.expr("count_if(dod != '') AS deceased"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.avg("age").alias("avg_age"),
        )
        .withColumn("mortality_pct", percent(F.col("deceased"), F.col("patients")))
    )
    table = KeyedTable(spark, job.path("patient_totals"), totals_df.schema, ["gender"])
    job.run(patient_totals=job.keep_current(totals_df, table))
    return table.read()
