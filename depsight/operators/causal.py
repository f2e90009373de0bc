"""Matching and treatment effects: treatment flags, balanced samples, propensity
scores, one-to-one caliper matching, balance diagnostics and bootstrap effects.

Every operator takes a ``treatment`` column, so all practices run in one plan
rather than one job per practice.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from depsight.functions import glm
from depsight.functions.ordering import column_quantiles, exact_quantiles, group_row_index, neighbours
from depsight.operators.models import uniform

KEY = ["package_name", "github_repo"]
LOG_CONTROLS = ["log_github_repo_contributions_count", "log_github_repo_size_in_kb",
                "log_github_repo_age_in_years", "log_github_repo_commit_staleness_in_days",
                "log_package_dependency_count", "log_package_total_downloads"]
OUTCOMES = ["vul_count", "mttu", "mttr"]


def assign_treatment(df: DataFrame, column: str, threshold: float | None = None,
                     quantile: float | None = None, name: str | None = None) -> DataFrame:
    """treated = 1 when the score reaches the cut: a fixed threshold or an exact quantile."""
    score = F.col(column).cast("double")
    out = df.withColumn("treatment", F.lit(name or column)).withColumn("score", score)
    if quantile is not None:
        cut = F.lit(exact_quantiles(df, column, [quantile])[0]).cast("double")
        out = out.withColumn("treated", (F.col("score") >= cut).cast("int"))
    else:
        out = out.withColumn("treated", (F.col("score") >= F.lit(float(threshold))).cast("int"))
    return out


def assign_practices(df: DataFrame, practices: list[str], threshold: float = 5.0) -> DataFrame:
    """One row per input row and practice, treated when the practice score >= ``threshold``."""
    cells = F.array(*[F.struct(F.lit(p).alias("treatment"), F.col(p).cast("double").alias("score"))
                      for p in practices])
    long = df.withColumn("_t", F.explode(cells)).select("*", "_t.treatment", "_t.score").drop("_t")
    return long.withColumn("treated", (F.col("score") >= F.lit(threshold)).cast("int"))


def treatment_balance(assigned: DataFrame) -> DataFrame:
    """Treated and control counts, treated share and treated-to-control ratio per treatment."""
    agg = assigned.groupBy("treatment").agg(F.count_if(F.col("treated") == 1).alias("treated"),
                                            F.count_if(F.col("treated") == 0).alias("control"))
    t, c = F.col("treated"), F.col("control")
    ratio = (F.when((c == 0) & (t > 0), F.lit(float("inf"))).when(c == 0, F.lit(None))
             .otherwise(t / c))
    return agg.select("treatment", t.cast("bigint"), c.cast("bigint"),
                      F.when(t + c > 0, t / (t + c)).alias("treated_share"), ratio.alias("ratio"))


def balanced_sample(assigned: DataFrame, seed: int = 42) -> DataFrame:
    """Per treatment, all rows of the smaller class and exactly as many rows of the larger.

    Larger-class rows are ranked by a seeded hash of their key, so the choice
    depends only on the seed and the keys.
    """
    sizes = assigned.groupBy("treatment").agg(
        F.least(F.count_if(F.col("treated") == 1), F.count_if(F.col("treated") == 0)).alias("_m"))
    ranked = assigned.withColumn("_u", uniform(seed, F.col("treatment"), *[F.col(k) for k in KEY]))
    ranked = group_row_index(ranked, ["treatment", "treated"], ["_u", *KEY], "_rank")
    out = ranked.join(sizes, "treatment").filter(F.col("_rank") < F.col("_m"))
    return out.drop("_u", "_rank", "_m")


def propensity_scores(rows: DataFrame, covariates: list[str] = LOG_CONTROLS) -> DataFrame:
    """Probability of treatment from a per-treatment penalised logistic fit (C = 1).

    Every row gets one: in the fit a covariate without a value counts as 0. The
    columns themselves come back unchanged.
    """
    raw = F.struct(*covariates).alias("_raw")
    rows = rows.select("*", raw).withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in covariates})
    betas = glm.fit_logistic_grouped(rows, "treatment", "treated", covariates)
    coef, prob = glm.logistic_probability(betas, "treatment", covariates, rows.sparkSession)
    scored = rows.join(F.broadcast(coef), "treatment").withColumn("propensity", prob).drop(
        *[c for c in coef.columns if c != "treatment"])
    return scored.withColumns({c: F.col(f"_raw.{c}") for c in covariates}).drop("_raw")


def caliper_match(scored: DataFrame, multiplier: float = 0.1) -> DataFrame:
    """One-to-one nearest-neighbour matching on propensity within a caliper, per treatment.

    Each treated row proposes to its single nearest control (ties to the
    smaller key); each control keeps its closest proposer (ties to the smaller
    treated key); a proposal stands only within ``multiplier`` sample
    deviations of the propensities. Nearest controls come from an ordered
    sweep over propensity (previous and next control), not from pairing rows.
    """
    calipers = scored.groupBy("treatment").agg(
        (F.lit(multiplier) * F.stddev_samp("propensity")).alias("caliper"))
    controls = (scored.filter(F.col("treated") == 0)
                .groupBy("treatment", "propensity")
                .agg(F.min(F.struct(*[F.col(k) for k in KEY])).alias("ckey")))
    cand = controls.select("treatment", "propensity", F.lit(0).alias("kind"),
                           F.struct(F.col("propensity").alias("ps"), "ckey").alias("payload"))
    treated = scored.filter(F.col("treated") == 1).select(
        "treatment", "propensity", F.lit(1).alias("kind"),
        F.lit(None).cast(cand.schema["payload"].dataType).alias("payload"),
        F.struct(*[F.col(k) for k in KEY]).alias("tkey"))
    rows = cand.withColumn("tkey", F.lit(None).cast(treated.schema["tkey"].dataType)).unionByName(treated)
    near = neighbours(rows, ["treatment"], "propensity", "kind", "payload").filter(F.col("kind") == 1)

    def option(side: str):
        return F.when(F.col(side).isNotNull(), F.struct(
            F.abs(F.col("propensity") - F.col(f"{side}.ps")).alias("distance"),
            F.col(f"{side}.ckey").alias("ckey")))
    best = F.least(option("prev"), option("next"))
    proposals = near.select("treatment", "tkey", best.alias("b")).filter(F.col("b").isNotNull())
    proposals = proposals.select("treatment", "tkey", "b.distance", "b.ckey")
    kept = proposals.groupBy("treatment", "ckey").agg(
        F.min(F.struct("distance", "tkey")).alias("w"))
    pairs = kept.join(calipers, "treatment").filter(F.col("w.distance") <= F.col("caliper"))
    return pairs.select("treatment",
                        F.col("w.tkey.package_name").alias("treated_package"),
                        F.col("w.tkey.github_repo").alias("treated_repo"),
                        F.col("ckey.package_name").alias("control_package"),
                        F.col("ckey.github_repo").alias("control_repo"),
                        F.col("w.distance").alias("distance"))


def matched_rows(scored: DataFrame, pairs: DataFrame) -> DataFrame:
    """The treated and control rows named in the pairs, with all their columns."""
    t = pairs.select("treatment", F.col("treated_package").alias("package_name"),
                     F.col("treated_repo").alias("github_repo"))
    c = pairs.select("treatment", F.col("control_package").alias("package_name"),
                     F.col("control_repo").alias("github_repo"))
    return scored.join(t.unionByName(c), ["treatment", *KEY], "left_semi")


def covariate_balance(before: DataFrame, after: DataFrame, covariates: list[str] = LOG_CONTROLS
                      ) -> DataFrame:
    """Standardised mean differences before and after matching, with the balance verdict."""
    def smd(df: DataFrame, stage: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("v"))
                          for c in covariates])
        long = df.select("treatment", "treated", F.explode(cells).alias("x")).select(
            "treatment", "treated", "x.*")
        t = F.col("treated") == 1
        agg = long.groupBy("treatment", "covariate").agg(
            F.avg(F.when(t, F.col("v"))).alias("mt"), F.avg(F.when(~t, F.col("v"))).alias("mc"),
            F.var_samp(F.when(t, F.col("v"))).alias("vt"), F.var_samp(F.when(~t, F.col("v"))).alias("vc"))
        div = F.sqrt((F.col("vt") + F.col("vc")) / 2)
        val = F.when(div.isNotNull() & (div > 0) & ~F.isnan(div), (F.col("mt") - F.col("mc")) / div)
        return agg.select("treatment", F.lit(stage).alias("stage"), "covariate",
                          F.coalesce(val, F.lit(0.0)).alias("smd"))
    # a treatment without matched rows still has its rows after matching, with a difference of 0
    names = F.array(*[F.lit(c) for c in covariates])
    grid = before.select("treatment").distinct().withColumn(
        "stage", F.explode(F.array(F.lit("before"), F.lit("after")))).withColumn("covariate", F.explode(names))
    both = grid.join(smd(before, "before").unionByName(smd(after, "after")), ["treatment", "stage", "covariate"], "left")
    both = both.withColumn("smd", F.coalesce("smd", F.lit(0.0)))
    verdict = both.groupBy("treatment", "stage").agg(
        F.bool_and(F.abs(F.col("smd")) < 0.1).alias("balanced"))
    return both.join(verdict, ["treatment", "stage"])


def outcome_rows(matched: DataFrame, outcomes: list[str] = OUTCOMES, positive_lags: bool = False,
                 cell_cols: tuple[str, ...] = ("treatment",)) -> DataFrame:
    """Long (cell..., outcome, key, treated, y) rows; nulls dropped, lags optionally > 0 only."""
    cells = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("y"))
                      for o in outcomes])
    long = matched.select(*cell_cols, *KEY, "treated", F.explode(cells).alias("x")).select(
        *cell_cols, *KEY, "treated", "x.*").filter(F.col("y").isNotNull() & ~F.isnan("y"))
    if positive_lags:
        long = long.filter((F.col("outcome") == "vul_count") | (F.col("y") > 0))
    return long


def every_outcome(effects: DataFrame, scored: DataFrame, outcomes: list[str] = OUTCOMES) -> DataFrame:
    """``effects`` with a row for every treatment of ``scored`` and outcome, nulls where nothing was matched."""
    grid = scored.select("treatment").distinct().withColumn(
        "outcome", F.explode(F.array(*[F.lit(o) for o in outcomes])))
    return grid.join(effects, ["treatment", "outcome"], "left")


def effect_means(long: DataFrame, cell_cols: list[str]) -> DataFrame:
    """Treated mean minus control mean per cell, with row and class counts."""
    t = F.col("treated") == 1
    agg = long.groupBy(*cell_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t).alias("n_t"), F.count_if(~t).alias("n_c"),
        F.avg(F.when(t, F.col("y"))).alias("m_t"), F.avg(F.when(~t, F.col("y"))).alias("m_c"))
    return agg.withColumn("ate", F.col("m_t") - F.col("m_c"))


#: Up to this many rows a cell is resampled row by row; a larger one is weighted. Cells are
#: treatments and outcomes, so the rows that are sent to every task do not grow with the data.
EXACT_ROWS = 10_000
#: Resample draws handled by one task.
DRAWS_PER_PARTITION = 4_000_000


def poisson_weight(u: Column) -> Column:
    """A Poisson count of mean 1 from a uniform value in [0, 1)."""
    below, term, weight = 0.0, math.exp(-1), None
    for k in range(18):  # a higher count has a chance under 1e-16
        below += term
        weight = (F if weight is None else weight).when(u < below, float(k))
        term /= k + 1
    return weight.otherwise(18.0)


def bootstrap(long: DataFrame, cell_cols: list[str], replicates: int = 2000, seed: int = 42,
              exact_rows: int = EXACT_ROWS) -> tuple[DataFrame, DataFrame]:
    """(per-cell intervals, replicate draws) by resampling each cell's rows with replacement.

    Rows get a dense index within their cell. In a cell of up to ``exact_rows``
    rows each replicate draws n indexes from a seeded hash of (cell, replicate,
    position) and looks them up. In a larger cell every row takes a Poisson
    count of its own in each replicate: that is how often a resample of many
    rows holds it, and it needs neither a join nor a shuffle of the draws.
    Replicates lacking a class are skipped.
    """
    spark = long.sparkSession
    indexed = group_row_index(long, cell_cols, [*KEY], "_i")
    counts = indexed.groupBy(*cell_cols).agg(F.count(F.lit(1)).alias("_n"))
    sizes = [int(r["_n"]) for r in counts.collect()]
    if not sizes:
        empty = spark.createDataFrame([], "x INT")
        return empty, empty
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(replicates * sum(sizes) / DRAWS_PER_PARTITION))
    cells, every = [F.col(c) for c in cell_cols], F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)).cast("array<long>"))
    picked = []
    if min(sizes) <= exact_rows:
        small = counts.filter(F.col("_n") <= exact_rows)
        # one row per (cell, replicate) spread over the tasks, then one row per draw
        per_rep = small.select(*cells, "_n", every.alias("replicate")).repartition(parts, *cells, "replicate")
        draws = per_rep.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("position"))
        draws = draws.withColumn("_i", F.floor(uniform(seed, *cells, F.col("replicate"), F.col("position"))
                                               * F.col("_n")).cast("long"))
        rows = indexed.join(F.broadcast(small), cell_cols, "left_semi").select(*cells, "_i", "treated", "y")
        picked.append(draws.join(F.broadcast(rows), [*cell_cols, "_i"]).select(
            *cells, "replicate", "treated", "y", F.lit(1.0).alias("w")))
    if max(sizes) > exact_rows:
        large = indexed.join(F.broadcast(counts.filter(F.col("_n") > exact_rows)), cell_cols, "left_semi")
        rows = large.select(*cells, "_i", "treated", "y").repartition(parts, "_i").withColumn("replicate", every)
        picked.append(rows.select(*cells, "replicate", "treated", "y", poisson_weight(
            uniform(seed, *cells, F.col("replicate"), F.col("_i"))).alias("w")).filter("w > 0"))

    def mean(treated: Column) -> Column:
        return F.sum(F.when(treated, F.col("w") * F.col("y"))) / F.sum(F.when(treated, F.col("w")))
    t = F.col("treated") == 1
    reps = reduce(DataFrame.unionByName, picked).groupBy(*cell_cols, "replicate").agg(
        (mean(t) - mean(~t)).alias("effect")).filter(F.col("effect").isNotNull())
    ci = reps.groupBy(*cell_cols).agg(F.percentile("effect", [0.025, 0.975]).alias("q"),
                                      F.count(F.lit(1)).alias("replicates"))
    ci = ci.select(*cell_cols, F.col("q")[0].alias("ci_low"), F.col("q")[1].alias("ci_high"),
                   F.col("replicates").cast("int"))
    return ci, reps


def bootstrap_effect(long: DataFrame, cell_cols: list[str], replicates: int = 2000, seed: int = 42
                     ) -> tuple[DataFrame, DataFrame]:
    """Exact effect, bootstrap interval and significance per cell, plus the replicate table."""
    means = effect_means(long, cell_cols)
    ci, reps = bootstrap(long, cell_cols, replicates, seed)
    out = means.join(ci, cell_cols, "left")
    sig = ~((F.col("ci_low") <= 0) & (F.lit(0) <= F.col("ci_high")))
    return out.withColumn("significant", F.when(F.col("ci_low").isNotNull(), sig)), reps


def tercile_rows(matched: DataFrame, controls: list[str], outcomes: list[str] = OUTCOMES) -> DataFrame:
    """Long rows labelled Low, Mid or High per control by its 1/3 and 2/3 quantiles (closed right)."""
    cuts = column_quantiles(matched, controls, [1 / 3, 2 / 3])
    cells = F.array(*[F.struct(F.lit(c).alias("control"), F.col(c).cast("double").alias("cv"),
                               F.array(*[F.lit(q).cast("double") for q in cuts[c]]).alias("q")) for c in controls])
    long = matched.withColumn("_c", F.explode(cells)).select("*", "_c.control", "_c.cv", "_c.q")
    tercile = (F.when(F.col("cv") <= F.col("q")[0], "Low").when(F.col("cv") <= F.col("q")[1], "Mid")
               .when(F.col("cv").isNotNull(), "High"))
    long = long.withColumn("tercile", tercile).filter(F.col("tercile").isNotNull())
    return outcome_rows(long, outcomes, cell_cols=("control", "tercile"))


def effects_table(stats: DataFrame, min_rows: int = 0) -> DataFrame:
    """Null effect columns where a cell has fewer than ``min_rows`` rows or one class."""
    ok = (F.col("n_t") > 0) & (F.col("n_c") > 0) & (F.col("rows") >= min_rows)
    return (stats.withColumn("ate", F.when(ok, F.col("ate")))
            .withColumn("ci_low", F.when(ok, F.col("ci_low")))
            .withColumn("ci_high", F.when(ok, F.col("ci_high")))
            .withColumn("significant", F.when(ok, F.col("significant"))))


def hz_parameters(n: int, p: int) -> tuple[float, float, float]:
    """Henze-Zirkler smoothing b, and the mean and variance of the statistic for normal rows.

    All three expectations have the form base^(-p/2) (1 + p x + p (p + 2) y).
    """
    def expectation(base: float, x: float, y: float) -> float:
        return base ** (-p / 2) * (1 + p * x + p * (p + 2) * y)

    smoothing = (n * (2 * p + 1) / 4) ** (1 / (p + 4)) / math.sqrt(2)
    square = smoothing ** 2
    single, joint = 1 + 2 * square, (1 + square) * (1 + 3 * square)
    r, q = square / single, square ** 2 / joint
    mean = 1 - expectation(single, r, r ** 2 / 2)
    variance = (2 * expectation(1 + 4 * square, 0, 0) + 2 * expectation(single ** 2, 2 * r ** 2, 3 * r ** 4 / 4)
                - 4 * expectation(joint, 3 * q / 2, q ** 2 / 2))
    return smoothing, mean, variance
