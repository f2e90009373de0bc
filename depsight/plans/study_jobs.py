"""Jobs for the study table, maintenance views and descriptive profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from depsight.operators import assembly, maintenance, profile
from depsight.plans import stages
from depsight.plans.study import Study


def final_dataset_build(spark: SparkSession, root: str) -> DataFrame:
    """The 29-column per-package study table, published with its two subsets."""
    return stages.final(Study.of(spark, root))


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """First-study rows with a value in every column."""
    return stages.complete(Study.of(spark, root))


def log_features(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows with ln(1 + x) of the six controls and both lags added."""
    return stages.logged(Study.of(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every numeric column of the study table."""
    st = Study.of(spark, root)
    return profile.describe(stages.final(st), assembly.FINAL_COLUMNS[2:])


def outcome_audit(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, zeros and missing values of the three outcomes."""
    return profile.outcome_audit(stages.rq1(Study.of(spark, root)), assembly.OUTCOMES)


def value_counts(spark: SparkSession, root: str, column: str = "vul_count") -> DataFrame:
    """Frequency of each value of one study column, null included."""
    return profile.value_counts(stages.rq1(Study.of(spark, root)), column)


def histogram(spark: SparkSession, root: str, column: str = "aggregated_score", bins: int = 20,
              by: str | None = None) -> DataFrame:
    """Equal-width histogram of one column of the complete rows."""
    return profile.histogram(stages.complete(Study.of(spark, root)), column, bins, by)


def density_curve(spark: SparkSession, root: str, column: str = "aggregated_score",
                  grid: int = 200) -> DataFrame:
    """Gaussian kernel density of one column of the complete rows."""
    return profile.density_curve(stages.complete(Study.of(spark, root)), column, grid)


def ecdf(spark: SparkSession, root: str, column: str = "avg_ttu") -> DataFrame:
    """Empirical distribution of interval update lag."""
    return profile.ecdf(stages.interval_metrics(Study.of(spark, root)), column)


def letter_values(spark: SparkSession, root: str) -> DataFrame:
    """Letter values of vulnerability count per Maintained score."""
    return profile.letter_values(stages.rq2(Study.of(spark, root)), "vul_count", "maintained")


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among the ten numeric first-study columns."""
    return profile.pearson_matrix(stages.rq1(Study.of(spark, root)), assembly.RQ1_COLUMNS[2:])


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlations among six controls and seventeen practices, lower triangle."""
    return profile.spearman_matrix(stages.final(Study.of(spark, root)),
                                   assembly.CONTROLS + assembly.PRACTICES)


def spearman_with_target(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of each practice with vulnerability count."""
    return profile.spearman_with_target(stages.final(Study.of(spark, root)), assembly.PRACTICES,
                                        "vul_count")


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return stages.maintenance_rows(Study.of(spark, root))


def critical_packages(spark: SparkSession, root: str) -> DataFrame:
    """Intervals of long-unpushed repos whose dependency updates lag over a month."""
    return maintenance.critical_packages(_rows(spark, root))


def repo_maturity(spark: SparkSession, root: str, exclude: list[str] | None = None) -> DataFrame:
    """Maintenance rows labelled New, Mature or Legacy."""
    return maintenance.repo_maturity(_rows(spark, root), exclude)


def maintenance_debt(spark: SparkSession, root: str) -> DataFrame:
    """Staleness times remediation lag per maintenance row."""
    return maintenance.maintenance_debt(_rows(spark, root))


def staleness_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance rows placed in staleness tiers."""
    return maintenance.staleness_tiers(_rows(spark, root))


def age_staleness_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean lags per repo-age by staleness cell."""
    return maintenance.age_staleness_grid(_rows(spark, root))


def lag_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median TTU and TTR over maintenance rows."""
    return maintenance.lag_medians(_rows(spark, root))


def yearly_lag_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean and deviation of lags per interval start year."""
    return maintenance.yearly_lag_trend(_rows(spark, root))


def staleness_trend_line(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of TTU on staleness."""
    return maintenance.staleness_trend_line(_rows(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of TTU per staleness tier."""
    return maintenance.box_stats(maintenance.staleness_tiers(_rows(spark, root)))


def multivariate_normality(spark: SparkSession, root: str) -> DataFrame:
    """Henze-Zirkler test of score and controls, raw and after the log transform."""
    st = Study.of(spark, root)
    raw = ["aggregated_score", *assembly.CONTROLS]
    logged = ["aggregated_score", *[f"log_{c}" for c in assembly.CONTROLS]]
    out = []
    for variant, df, cols in (("raw", stages.complete(st), raw), ("logged", stages.logged(st), logged)):
        n, hz, p = profile.henze_zirkler(df, cols)
        out.append((variant, n, hz, p, None if p is None else bool(p > 0.05)))
    return spark.createDataFrame(out, "variant STRING, n BIGINT, hz DOUBLE, p_value DOUBLE, normal BOOLEAN")


def final_dataset_subsets(spark: SparkSession, root: str) -> DataFrame:
    """Both research-question subsets of the study table in one result; each is also published by itself."""
    st = Study.of(spark, root)
    controls = [c for c in assembly.RQ1_COLUMNS if c not in ("aggregated_score", "vul_count", "mttr", "mttu")]
    columns = [*controls, "aggregated_score", *assembly.RQ2_PRACTICES, "vul_count", "mttr", "mttu"]
    parts = [("rq1", stages.rq1(st)), ("rq2", stages.rq2(st))]
    rows = [df.select(F.lit(name).alias("subset"), *[F.col(c) for c in columns if c in df.columns]) for name, df in parts]
    both = rows[0].unionByName(rows[1], allowMissingColumns=True)
    return both.select("subset", *columns)
