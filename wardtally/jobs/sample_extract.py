"""Extract a small, deterministic sample of complete patient records for demos and development."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators.frames import create_local_df, union_all
from wardtally.sources.filesystem import escape_glob
from wardtally.sources.sinks import write_csv
from wardtally.sources.tables import read_table
from wardtally.workspace import scratch_folder, run_concurrently

SAMPLE_SIZE = 100
PATIENT_TABLES = [
    "patients",
    "diagnoses_icd",
    "labevents",
    "drgcodes",
    "procedures_icd",
    "services",
]


def patient_sample_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all rows for 100 sampled patients to CSV and return row counts per patient and table.

    Selects the patients whose IDs have the lowest SHA-256 hashes. The sample is pseudo-random,
    reproducible across runs and largely stable as the tables grow.
    """
    output_dir = output_dir or scratch_folder(spark)
    subjects = read_table(spark, data_dir, "patients").select("subject_id").distinct()
    sampled_rows = subjects.orderBy(F.expr("sha2(string(subject_id), 256)")).take(
        SAMPLE_SIZE
    )
    sample = create_local_df(spark, sampled_rows, subjects.schema)
    # A literal IN list allows predicate pushdown, so scans can skip entire row groups.
    is_sampled = F.col("subject_id").isin([row.subject_id for row in sampled_rows])

    def extract_table(name: str) -> DataFrame:
        path = f"{output_dir}/extract/{name}.csv"
        rows = read_table(spark, data_dir, name).where(is_sampled)
        write_csv(rows.hint("rebalance"), path)
        reader = spark.read.schema(rows.schema).options(
            header=True, escape='"', multiLine=True
        )
        written = reader.csv(escape_glob(path)).select("subject_id")
        return written.withColumns({"table_name": F.lit(name), "n": F.lit(1)})

    write_csv(
        sample.orderBy("subject_id"), f"{output_dir}/extract/sampled_subjects.csv"
    )
    written = run_concurrently(
        spark, (partial(extract_table, name) for name in PATIENT_TABLES)
    )
    zero_counts = sample.withColumns(
        {"table_name": F.explode(F.lit(PATIENT_TABLES)), "n": F.lit(0)}
    )
    grouped = union_all([zero_counts, *written]).groupBy("subject_id", "table_name")
    return grouped.agg(F.sum("n").alias("row_count"))
