"""End-to-end patient study job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators import integrity, profiling
from wardtally.operators.frames import union_all
from wardtally.plans import patients
from wardtally.plans.diagnoses import rank_titles_of_deceased
from wardtally.plans.profiles import PREVIEW_ROWS, STUDY_TABLES
from wardtally.plans.quality import patient_invalid_flags
from wardtally.sources.sinks import write_table, write_tables
from wardtally.sources.tables import read_tables
from wardtally.workspace import scratch_folder


def patient_study_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and validate patients and diagnoses, and write the age, mortality and visit analyses.

    Each analysis is written to its own table. Returns the study's key metrics.
    """
    output_dir = output_dir or scratch_folder(spark)
    tables = read_tables(spark, data_dir, *STUDY_TABLES)
    features = write_table(
        patients.patient_features(spark, data_dir), f"{output_dir}/patient_features"
    )
    _, diagnoses, dictionary = tables.values()
    age_counts = patients.count_ages(features)
    written = write_tables(
        spark,
        output_dir,
        {
            "burden_box_by_mortality": partial(patients.box_burdens, features),
            "feature_summary": partial(patients.describe_features, features),
            "age_diagnosis_scatter": partial(patients.scatter_points, features),
            "feature_means": partial(_compute_feature_means, features),
            "quality_checks": partial(_run_quality_checks, *tables.values()),
            "table_preview": partial(profiling.first_rows, tables, PREVIEW_ROWS),
            "column_info": partial(profiling.column_info, tables),
            "null_patterns": partial(
                profiling.missing_patterns, {"patients": tables["patients"]}
            ),
            "top_diagnoses_of_deceased": partial(
                rank_titles_of_deceased, features, diagnoses, dictionary
            ),
            "age_histogram": partial(patients.bin_ages, age_counts),
            "age_density_curve": partial(patients.smooth_ages, age_counts),
            "deaths_by_month": partial(patients.count_deaths, features),
        },
    )
    return written["quality_checks"].union(written["feature_means"])


def _run_quality_checks(
    people: DataFrame, diagnoses: DataFrame, dictionary: DataFrame
) -> DataFrame:
    return union_all(
        [
            _unpivot_metrics(
                people.select(*patient_invalid_flags()),
                invalid_gender="count_if(invalid_gender)",
                invalid_age="count_if(invalid_age)",
            ),
            _unpivot_metrics(
                integrity.duplicate_summary(people),
                patient_rows="row_count",
                duplicate_patients="duplicate_rows",
            ),
            _unpivot_metrics(
                integrity.duplicate_summary(diagnoses),
                diagnosis_rows="row_count",
                duplicate_diagnoses="duplicate_rows",
            ),
            _unpivot_metrics(
                integrity.relationship_summary(diagnoses, people, ["subject_id"]),
                orphan_diagnoses="null_key_rows + orphan_rows",
            ),
            _unpivot_metrics(dictionary, lookup_rows="count(*)"),
        ]
    )


def _compute_feature_means(features: DataFrame) -> DataFrame:
    return _unpivot_metrics(
        features,
        deceased="count_if(is_deceased)",
        mean_age="avg(anchor_age)",
        mean_diagnoses_alive="avg(total_diagnoses) FILTER (WHERE NOT is_deceased)",
        mean_diagnoses_deceased="avg(total_diagnoses) FILTER (WHERE is_deceased)",
        mean_visits_alive="avg(total_visits) FILTER (WHERE NOT is_deceased)",
        mean_visits_deceased="avg(total_visits) FILTER (WHERE is_deceased)",
    )


def _unpivot_metrics(df: DataFrame, **metrics: str) -> DataFrame:
    """Evaluate SQL expressions that yield a single row and unpivot to ``(item, figure)`` rows."""
    wide = df.selectExpr(*(f"double({sql}) AS {name}" for name, sql in metrics.items()))
    return wide.unpivot([], list(metrics), "item", "figure")
