"""Patient analysis: per-patient features and the aggregates used for charts.

The data is not cleaned. Duplicate rows and out-of-range ages are included unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.numbers import percent
from wardtally.operators import distribution
from wardtally.operators.comparison import correlate
from wardtally.operators.frames import create_local_df, alias_columns
from wardtally.operators.joins import lookup_join
from wardtally.sources.schemas import GENDERS, MAX_AGE, MIN_AGE
from wardtally.sources.tables import read_table
from wardtally.workspace import materialize

AGE_BINS = 15
CURVE_POINTS = 200
COHORTS = ("all", "alive", "deceased")
BURDEN_COLUMNS = ["total_diagnoses", "total_visits"]
MEASURES = ["anchor_age", *BURDEN_COLUMNS]
BOX_PLOT_KEYS = ["measure", "is_deceased"]
GROUP = ["gender", "age_band"]
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def plausible_age() -> Column:
    """Return the patient's age if it is in the valid range, otherwise null."""
    return F.when(F.col("anchor_age").between(MIN_AGE, MAX_AGE), F.col("anchor_age"))


def demographic_group() -> list[Column]:
    """Return ``gender`` and ten-year ``age_band`` columns, with fallbacks for invalid values."""
    gender = F.col("gender")
    decade = F.floor(plausible_age() / 10) * 10
    age_band = F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    return alias_columns(
        gender=F.when(gender.isin(*GENDERS), gender).otherwise("other"),
        age_band=F.coalesce(age_band, F.lit("unknown")),
    )


def burden_by_subject(diagnoses: DataFrame) -> DataFrame:
    """Count diagnoses and distinct admissions per subject."""
    return (
        diagnoses.where("subject_id IS NOT NULL")
        .groupBy("subject_id")
        .agg(
            *alias_columns(
                total_diagnoses=F.count("*"), total_visits=F.count_distinct("hadm_id")
            )
        )
    )


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add diagnosis and visit counts and an ``is_deceased`` flag to each patient row.

    Both counts are null rather than 0 for patients with no diagnoses, to exclude them from means.
    """
    burden = burden_by_subject(read_table(spark, data_dir, "diagnoses_icd"))
    features = lookup_join(
        read_table(spark, data_dir, "patients"), burden, ["subject_id"]
    )
    return features.withColumn("is_deceased", F.col("dod").isNotNull())


def deceased_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of deceased patients, with their month of death."""
    deceased = patient_features(spark, data_dir).where("is_deceased")
    return deceased.drop("is_deceased").withColumn("death_month", F.month("dod"))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise age, diagnosis counts and visit counts, overall and by mortality status."""
    return describe_features(patient_features(spark, data_dir))


def describe_features(features: DataFrame) -> DataFrame:
    """Compute :func:`feature_summary` from a feature DataFrame."""
    keys = ["cohort", "measure"]
    unpivoted = _explode_cohorts(features).unpivot(
        "cohort", MEASURES, "measure", "value"
    )
    stats = distribution.describe_column(unpivoted, keys, "value")
    rows = [(cohort, measure) for cohort in COHORTS for measure in MEASURES]
    all_groups = create_local_df(
        features.sparkSession, rows, "cohort string, measure string"
    )
    return all_groups.join(stats, keys, "left").fillna({"n": 0})


def burden_box_by_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for diagnosis and visit counts by mortality status."""
    return box_burdens(patient_features(spark, data_dir))


def box_burdens(features: DataFrame) -> DataFrame:
    """Compute :func:`burden_box_by_mortality` from a feature DataFrame."""
    value_counts = distribution.weighted_values(
        _unpivot_burdens(features), BOX_PLOT_KEYS, "value"
    )
    return distribution.box_plot(value_counts, BOX_PLOT_KEYS)


def burden_outlier_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient rows whose diagnosis or visit count is outside the box plot fences."""
    burdens = _unpivot_burdens(materialize(patient_features(spark, data_dir)))
    quartiles = distribution.describe_column(burdens, BOX_PLOT_KEYS, "value").select(
        *BOX_PLOT_KEYS, "q1", "q3"
    )
    return (
        lookup_join(burdens, quartiles, BOX_PLOT_KEYS, "inner")
        .where(~distribution.within_fences())
        .selectExpr(
            "subject_id",
            *BOX_PLOT_KEYS,
            "value",
            "if(value < q1, 'low', 'high') AS side",
        )
    )


def age_diagnosis_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients at each point of the age vs. diagnosis count scatter plot."""
    return scatter_points(patient_features(spark, data_dir))


def scatter_points(features: DataFrame) -> DataFrame:
    """Compute :func:`age_diagnosis_scatter` from a feature DataFrame."""
    return (
        features.where("anchor_age IS NOT NULL AND total_diagnoses IS NOT NULL")
        .groupBy("anchor_age", "total_diagnoses", "is_deceased")
        .agg(F.count("*").alias("patients"))
    )


def age_diagnosis_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate age with diagnosis count, overall and by mortality status."""
    points = _explode_cohorts(age_diagnosis_scatter(spark, data_dir)).selectExpr(
        "cohort", "anchor_age AS x", "total_diagnoses AS y", "patients AS weight"
    )
    all_cohorts = create_local_df(
        spark, [(cohort,) for cohort in COHORTS], "cohort string"
    )
    return all_cohorts.join(correlate(points, ["cohort"]), "cohort", "left").fillna(
        {"n": 0}
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient count and mean age for each of 15 equal-width age bins."""
    return bin_ages(count_ages(read_table(spark, data_dir, "patients")))


def count_ages(patients: DataFrame) -> DataFrame:
    """Count patient rows by age, as input for the histogram and density curve."""
    return distribution.weighted_values(patients, [], "anchor_age")


def bin_ages(ages: DataFrame) -> DataFrame:
    """Compute :func:`age_histogram` from the output of :func:`count_ages`."""
    bins = distribution.histogram(ages, AGE_BINS)
    return bins.withColumnsRenamed({"n": "patients", "mean": "mean_age"})


def age_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve to overlay on the age histogram."""
    return smooth_ages(count_ages(read_table(spark, data_dir, "patients")))


def smooth_ages(ages: DataFrame) -> DataFrame:
    """Compute :func:`age_density_curve` from the output of :func:`count_ages`."""
    curve = distribution.density_curve(ages, CURVE_POINTS, AGE_BINS)
    return curve.withColumnRenamed("value", "age")


def deaths_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths by month of the year, including months with no deaths."""
    return count_deaths(read_table(spark, data_dir, "patients"))


def count_deaths(patients: DataFrame) -> DataFrame:
    """Compute :func:`deaths_by_month` from a patient DataFrame."""
    spark = patients.sparkSession
    deaths = (
        patients.where("dod IS NOT NULL")
        .groupBy(F.month("dod").alias("month"))
        .agg(F.count("*").alias("deaths"))
    )
    months = create_local_df(
        spark, enumerate(MONTH_NAMES, start=1), "month int, month_name string"
    )
    # Safe to broadcast: the counts have at most 12 rows.
    return months.join(F.broadcast(deaths), "month", "left").fillna({"deaths": 0})


def mortality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patient counts, deaths and valid ages by gender and age band, with totals.

    Rows are pre-aggregated by gender and age so the cube does not expand individual patient rows.
    """
    patients = read_table(spark, data_dir, "patients")
    counts = (
        patients.select(*demographic_group(), plausible_age().alias("age"), "dod")
        .groupBy(*GROUP, "age")
        .agg(F.count("*").alias("n"), F.count("dod").alias("died"))
    )
    totals = counts.cube(*GROUP).agg(
        F.expr("sum(n) AS patients"),
        F.expr("sum(n - died) AS alive"),
        F.expr("sum(died) AS deceased"),
        percent(F.sum("died"), F.sum("n")).alias("mortality_pct"),
        F.expr("min(age) AS min_age"),
        F.expr("max(age) AS max_age"),
        F.expr("sum(n * age) / sum(if(age IS NULL, NULL, n)) AS avg_age"),
    )
    return totals.where("patients > 0").fillna("all", GROUP)


def _unpivot_burdens(features: DataFrame) -> DataFrame:
    return features.unpivot(
        ["subject_id", "is_deceased"], BURDEN_COLUMNS, "measure", "value"
    )


def _explode_cohorts(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for the ``all`` cohort and once for ``alive`` or ``deceased``."""
    cohorts = F.expr("array('all', if(is_deceased, 'deceased', 'alive'))")
    return df.withColumn("cohort", F.explode(cohorts))
