"""Metrics and fixed-width text rendering for the six-section profiling report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardtally.functions.numbers import zero_if_null, ratio_to_tenths
from wardtally.operators.frames import create_local_df, union_all
from wardtally.operators.ranking import top_rows
from wardtally.plans.diagnoses import (
    TOP_COUNT,
    UNKNOWN_TITLE,
    frequency_desc_order,
    deduplicate_titles,
)
from wardtally.sources.schemas import DIAGNOSIS_KEY

GENDER_SECTION, TOP_SECTION = 2, 4
ONE_DECIMAL_METRICS = ("avg_age", "avg_diagnoses", "mortality_pct")

# Templates for the report and its repeated lines.
TEMPLATE = """\
============================================================
        DATA PROFILING REPORT
============================================================

1. DATASET OVERVIEW
  Total patients                 : {patients}
  Total diagnosis records        : {diagnoses}
  Unique ICD code/version pairs  : {code_pairs}

2. GENDER DISTRIBUTION
{gender_lines}
3. AGE DISTRIBUTION
  Minimum age : {min_age}
  Maximum age : {max_age}
  Average age : {avg_age}

4. TOP 10 DIAGNOSES
        Code  |  Version  |  Freq       |  Description
    ------------------------------------------------------------------------
{top_lines}
5. DIAGNOSES PER PATIENT
  Average diagnoses per patient: {avg_diagnoses}

6. MORTALITY INSIGHT
  Alive    : {alive}
  Deceased : {deceased}
  Mortality rate: {mortality_pct}%

============================================================
"""
GENDER_LINE = "  {item:8}: {figure:.0f}\n"
TOP_LINE = (
    "    {icd_code:>8}  |  ICD-{icd_version:2}  |  {figure:4.0f} times  |  {title}\n"
)


def report_figures(
    patients: DataFrame, diagnoses: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Compute one metric (``figure``) per ``section`` and ``item`` from the feeds' valid records.

    Top diagnosis rows also include ``rank``, code, version and ``title``. Evaluation is eager,
    scans each input once and writes no intermediate results.
    """
    counts = _count_diagnoses(diagnoses).persist()
    try:
        metrics = _compute_metrics(patients, counts, lookup)
        return create_local_df(
            patients.sparkSession, metrics.collect(), metrics.schema.toNullable()
        )
    finally:
        counts.unpersist()


def _compute_metrics(
    patients: DataFrame, counts: DataFrame, lookup: DataFrame
) -> DataFrame:
    has_code = F.col("icd_code").isNotNull()
    frequency = F.col("frequency")
    record_count = zero_if_null(F.sum(F.when(has_code, frequency)))
    subject_count = zero_if_null(F.sum(F.when(~has_code, F.col("groups"))))
    diagnosis_metrics = _unpivot_metrics(
        (1, "diagnoses", record_count),
        (1, "code_pairs", F.count_if(has_code)),
        (5, "avg_diagnoses", ratio_to_tenths(record_count, subject_count)),
    )

    patient_count = F.count("*")
    deceased_count = F.expr("count_if(dod != '')")
    patient_metrics = _unpivot_metrics(
        (1, "patients", patient_count),
        (2, "Female", F.expr("count_if(gender = 'F')")),
        (2, "Male", F.expr("count_if(gender = 'M')")),
        (3, "min_age", F.min("age")),
        (3, "max_age", F.max("age")),
        (3, "avg_age", ratio_to_tenths(F.sum("age"), patient_count)),
        (6, "alive", patient_count - deceased_count),
        (6, "deceased", deceased_count),
        (6, "mortality_pct", ratio_to_tenths(deceased_count * 100, patient_count)),
    )
    return union_all(
        [
            patients.select(patient_metrics).where(
                f"section != {GENDER_SECTION} OR figure > 0"
            ),
            counts.select(diagnosis_metrics),
            _top_diagnoses(counts.where(has_code), lookup),
        ]
    )


def render(metrics: Sequence[Row]) -> str:
    """Render the report text from the output of :func:`report_figures` (at most 22 rows)."""

    def render_section(section: int, template: str, sort_col: str) -> str:
        rows = sorted(
            (row for row in metrics if row.section == section),
            key=lambda r: r[sort_col],
        )
        return "".join(template.format(**row.asDict()) for row in rows)

    return TEMPLATE.format(
        gender_lines=render_section(GENDER_SECTION, GENDER_LINE, "item"),
        top_lines=render_section(TOP_SECTION, TOP_LINE, "rank"),
        **{
            row.item: _format_metric(row)
            for row in metrics
            if row.section != TOP_SECTION
        },
    )


def _format_metric(row: Row) -> str:
    if row.figure is None:
        return "n/a"
    return format(row.figure, ".1f" if row.item in ONE_DECIMAL_METRICS else ".0f")


def _count_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Compute ``frequency`` per diagnosis, plus a null-code row counting subjects in ``groups``."""
    return (
        diagnoses.groupingSets(
            [DIAGNOSIS_KEY, ["subject_id"]], *DIAGNOSIS_KEY, "subject_id"
        )
        .agg(F.count("*").alias("records"))
        .groupBy(*DIAGNOSIS_KEY)
        .agg(F.sum("records").alias("frequency"), F.count("*").alias("groups"))
    )


def _top_diagnoses(counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the top ten diagnoses with titles, broadcasting them so the lookup can be any size."""
    top_codes = top_rows(counts, frequency_desc_order(), TOP_COUNT)
    titles = deduplicate_titles(
        lookup.join(F.broadcast(top_codes), DIAGNOSIS_KEY, "left_semi")
    )
    return top_codes.join(F.broadcast(titles), DIAGNOSIS_KEY, "left").select(
        F.lit(TOP_SECTION).alias("section"),
        F.concat_ws("/", *DIAGNOSIS_KEY).alias("item"),
        F.col("frequency").cast("double").alias("figure"),
        F.coalesce("title", F.lit(UNKNOWN_TITLE)).alias("title"),
        "rank",
        *DIAGNOSIS_KEY,
    )


def _unpivot_metrics(*aggregates: tuple[int, str, Column]) -> Column:
    """Unpivot aggregates computed in a single pass into one row per metric."""
    structs = [
        F.struct(F.lit(section), F.lit(item), value.cast("double"))
        for section, item, value in aggregates
    ]
    return F.inline(F.array(*structs)).alias("section", "item", "figure")
