"""Maintenance analytics over interval-level lags joined to repo age and staleness.

A package with many release intervals contributes one row per interval, so
it weighs more; that weighting is part of the definition of these views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from depsight.functions.ordering import column_quantiles, group_quantiles

MAINTENANCE_COLUMNS = ["package_name", "github_repo", "snapshot_start", "avg_ttu", "avg_ttr",
                       "repo_age_years", "commit_staleness_days"]


def maintenance_rows(metrics: DataFrame, age: DataFrame) -> DataFrame:
    """Every interval paired with every age/staleness row of the same package."""
    return metrics.join(age, "package_name", "inner").select(*MAINTENANCE_COLUMNS)


def critical_packages(rows: DataFrame, stale: int = 180, ttu: float = 30) -> DataFrame:
    """Rows unpushed for more than ``stale`` days whose update lag exceeds ``ttu`` days."""
    return rows.filter((F.col("commit_staleness_days") > stale) & (F.col("avg_ttu") > ttu))


def repo_maturity(rows: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """New under 2 years, Mature under 5, else Legacy (unknown age included)."""
    label = (F.when(F.col("repo_age_years") < 2, "New").when(F.col("repo_age_years") < 5, "Mature")
             .otherwise("Legacy"))
    out = rows.withColumn("repo_maturity", label)
    if exclude:
        out = out.filter(~F.col("repo_maturity").isin(*exclude))
    return out


def maintenance_debt(rows: DataFrame) -> DataFrame:
    """Days since the last push times remediation lag."""
    return rows.withColumn("maintenance_debt_score",
                           F.col("commit_staleness_days").cast("double") * F.col("avg_ttr"))


def staleness_tiers(rows: DataFrame, breaks: tuple[int, int, int] = (30, 90, 180)) -> DataFrame:
    """Fresh, Aging, Stale or Critical; bins closed on the right, unknown stays null."""
    s = F.col("commit_staleness_days")
    tier = (F.when(s.isNull(), F.lit(None).cast("string")).when(s <= breaks[0], "Fresh")
            .when(s <= breaks[1], "Aging").when(s <= breaks[2], "Stale").otherwise("Critical"))
    return rows.withColumn("staleness_tier", tier)


def age_staleness_grid(rows: DataFrame, age_width: float = 2.0, stale_width: int = 30) -> DataFrame:
    """Mean TTR and TTU per (2-year age bin, 30-day staleness bin); null bins kept."""
    age_bin = (F.floor(F.col("repo_age_years") / age_width) * age_width).cast("double")
    stale_bin = (F.floor(F.col("commit_staleness_days") / stale_width) * stale_width).cast("bigint")
    return rows.groupBy(age_bin.alias("age_bin"), stale_bin.alias("stale_bin")).agg(
        F.avg("avg_ttr").alias("mean_ttr"), F.avg("avg_ttu").alias("mean_ttu"))


def lag_medians(rows: DataFrame) -> DataFrame:
    """Exact medians of TTU and TTR (mean of the two middle values for an even count)."""
    found = column_quantiles(rows, ["avg_ttu", "avg_ttr"], [0.5])
    return rows.sparkSession.createDataFrame([(*found["avg_ttu"], *found["avg_ttr"])], "median_ttu double, median_ttr double")


def yearly_lag_trend(rows: DataFrame) -> DataFrame:
    """Mean and sample deviation of TTU and TTR per year of interval start."""
    return (rows.groupBy(F.year("snapshot_start").cast("int").alias("year")).agg(
        F.avg("avg_ttu").alias("mean_mttu"), F.stddev_samp("avg_ttu").alias("std_mttu"),
        F.avg("avg_ttr").alias("mean_mttr"), F.stddev_samp("avg_ttr").alias("std_mttr"))
        .orderBy("year"))


def staleness_trend_line(rows: DataFrame) -> DataFrame:
    """Least-squares line of TTU on staleness."""
    both = rows.filter(F.col("commit_staleness_days").isNotNull() & F.col("avg_ttu").isNotNull())
    x = F.col("commit_staleness_days").cast("double")
    return both.agg(F.regr_slope("avg_ttu", x).alias("slope"),
                    F.regr_intercept("avg_ttu", x).alias("intercept"),
                    F.count(F.lit(1)).alias("n"))


def box_stats(rows: DataFrame, value: str = "avg_ttu", group: str = "staleness_tier") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count per group over non-null values.

    Quartiles come from value counts in order; the small
    per-group table is joined back (one row per group, a null group included)
    and the whiskers and outliers follow in a single conditional aggregate:
    values outside the whiskers are exactly those outside the fences.
    """
    vals = rows.select(F.col(group).alias("g"), F.col(value).alias("v")).filter(F.col("v").isNotNull())
    q = group_quantiles(vals, "g", "v", [0.25, 0.5, 0.75])
    q = q.select(F.col("g").alias("qg"), "n", F.col("q")[0].alias("q1"),
                 F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    joined = vals.join(q, vals["g"].eqNullSafe(q["qg"]))
    res = joined.groupBy("g", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"))
    return res.select(F.col("g").alias(group), F.col("n").cast("bigint"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", F.col("outliers").cast("bigint"))
