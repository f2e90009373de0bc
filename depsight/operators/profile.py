"""Cleaning, profiling and correlation of the study tables.

Summaries are single aggregations over an unpivoted (column, value) view,
so one pass serves every column. Rank correlations use per-value rank maps
(value counts and a running total) joined back to the rows; no column is
collected to the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from depsight.functions.ordering import exact_quantiles, group_quantiles, row_index, running, running_total


def _is_missing(col: Column, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, quartiles and max per column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("x")).select("x.*")
    agg = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = group_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75]).drop("n")
    return agg.join(quartiles, "column_name", "left").select("column_name", F.col("count").cast("bigint"), F.col("null_count").cast("bigint"),
                      "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q75"), "max")


def outcome_audit(df: DataFrame, columns: list[str]) -> DataFrame:
    """Smallest value, number of zeros and number of null or NaN values per outcome."""
    parts = []
    for c in columns:
        v = F.col(c).cast("double")
        missing = v.isNull() | F.isnan(v)
        parts.append(df.agg(F.min(F.when(~missing, v)).alias("min_value"),
                            F.count_if(v == 0).alias("zeros"),
                            F.count_if(missing).alias("missing"))
                     .select(F.lit(c).alias("column_name"), "min_value",
                             F.col("zeros").cast("bigint"), F.col("missing").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of every value of one column, null included."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))


def complete_cases(df: DataFrame) -> DataFrame:
    """Rows with no null and no NaN in any column."""
    cond = F.lit(True)
    for field in df.schema.fields:
        cond = cond & ~_is_missing(F.col(field.name), field.dataType.simpleString())
    return df.filter(cond)


def log1p_or_null(col: Column) -> Column:
    return F.when(col > -1, F.log1p(col.cast("double")))


def log_features(df: DataFrame, columns: list[str], base: str = "e") -> DataFrame:
    """Add ``log_<name>`` = ln(1 + x) (or log10(x + 1)); a value <= -1 gives null."""
    out = df
    for c in columns:
        x = F.col(c).cast("double")
        val = log1p_or_null(x) if base == "e" else F.when(x > -1, F.log10(x + 1))
        out = out.withColumn(f"log_{c}", val)
    return out


def histogram(df: DataFrame, column: str, bins: int = 20, by: str | None = None) -> DataFrame:
    """Equal-width counts and densities per group; the last bin holds the maximum."""
    grp = F.col(by).cast("string") if by else F.lit(None).cast("string")
    vals = df.select(grp.alias("grp"), F.col(column).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.groupBy("grp").agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                    F.count(F.lit(1)).alias("n"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    joined = vals.join(F.broadcast(stats), vals["grp"].eqNullSafe(stats["grp"])).drop(stats["grp"])
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins)))
    counts = joined.groupBy("grp", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("grp", "lo", "width", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, grid["grp"].eqNullSafe(counts["grp"]) & (grid["bin"] == counts["bin"]),
                    "left").select(grid["grp"], grid["bin"], "lo", "width", "n", "count")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        "grp", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        cnt.alias("count"),
        F.when(F.col("width") > 0, cnt / (F.col("n") * F.col("width"))).alias("density"))


def density_curve(df: DataFrame, column: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` even points with bandwidth sd * n^(-1/5).

    A first aggregate yields n, sd, min and max; a second computes all grid
    densities as ``grid`` sums in one pass over the rows, so the work is
    linear in the rows and nothing is joined or exploded.
    """
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    s = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                 F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    spark = df.sparkSession
    schema = "j INT, x DOUBLE, density DOUBLE"
    if s["n"] is None or s["n"] < 2 or not s["sd"] or s["sd"] == 0:
        return spark.createDataFrame([], schema)
    n, sd, lo, hi = int(s["n"]), float(s["sd"]), float(s["lo"]), float(s["hi"])
    h = sd * n ** (-0.2)
    points = [lo + j * (hi - lo) / (grid - 1) for j in range(grid)]
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = vals.agg(*[F.sum(F.exp(-0.5 * F.pow((F.lit(g) - F.col("v")) / F.lit(h), 2))).alias(f"d{j}")
                      for j, g in enumerate(points)])
    long = sums.select(F.explode(F.array(*[
        F.struct(F.lit(j + 1).alias("j"), F.lit(g).alias("x"), (F.col(f"d{j}") * norm).alias("density"))
        for j, g in enumerate(points)])).alias("r")).select("r.*")
    return long


def ecdf(df: DataFrame, column: str) -> DataFrame:
    """Share of non-null values at or below each distinct value."""
    vals = df.select(F.col(column).cast("double").alias("value")).filter(
        F.col("value").isNotNull() & ~F.isnan("value"))
    counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("c"))
    cum = running_total(counts, "value", "c", "rows_at_or_below")
    total = counts.agg(F.sum("c").alias("n")).withColumn("_k", F.lit(1))
    return cum.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        "value", F.col("rows_at_or_below").cast("bigint"),
        (F.col("rows_at_or_below") / F.col("n")).alias("share"))


def letter_values(df: DataFrame, value: str, by: str, max_levels: int = 60) -> DataFrame:
    """Nested tail quantiles per group: level i spans quantiles 2^-(i+1) and 1 - 2^-(i+1)."""
    vals = df.select(F.col(by).alias("g"), F.col(value).cast("double").alias("v")).filter(
        F.col("v").isNotNull())
    probs = []
    for i in range(1, max_levels + 1):
        probs += [2.0 ** -(i + 1), 1 - 2.0 ** -(i + 1)]
    agg = group_quantiles(vals, "g", "v", probs)
    levels = F.greatest(F.lit(1), F.floor(F.log2(F.col("n"))).cast("int") - 3)
    rows = agg.select("g", "n", levels.alias("L"), "q",
                      F.explode(F.sequence(F.lit(1), F.lit(max_levels))).alias("level"))
    rows = rows.filter(F.col("level") <= F.col("L"))
    return rows.select(F.col("g").alias(by), F.col("level").cast("int"), F.col("n").cast("bigint"),
                       F.element_at("q", 2 * F.col("level") - 1).alias("lower"),
                       F.element_at("q", 2 * F.col("level")).alias("upper"))


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Correlation of every ordered pair of columns over rows with no null."""
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna(how="any")
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs.append(F.var_pop(c).alias(f"var__{c}"))
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            aggs.append(F.covar_pop(a, b).alias(f"r__{a}__{b}"))
    s = clean.agg(*aggs)
    cells = []
    for a in columns:
        for b in columns:
            ok = (F.col("n") >= 2) & (F.col(f"var__{a}") > 0) & (F.col(f"var__{b}") > 0)
            if a == b:
                r = F.lit(1.0)
            else:
                x, y = (a, b) if columns.index(a) < columns.index(b) else (b, a)
                r = F.col(f"r__{x}__{y}") / F.sqrt(F.col(f"var__{a}") * F.col(f"var__{b}"))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.when(ok, r).cast("double").alias("r")))
    return s.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def _mean_ranks(counts: DataFrame, keys: list[str], value: str, rank_col: str) -> DataFrame:
    """Mean (tie-averaged) rank of each distinct ``value`` within its keys; ``c`` counts each row's copies."""
    ties = counts.groupBy(*keys, value).agg(F.sum("c").alias("_c"))
    upto = running(ties, keys, [value], F.sum, "_c", "_upto")
    return upto.select(*keys, value, (F.col("_upto") - (F.col("_c") - 1) / 2.0).alias(rank_col))


def _rank_moments(ranked: DataFrame, keys: list[str], sizes: DataFrame) -> DataFrame:
    """(keys, n, cov, vx, vy) of ranks rx and ry, where ``c`` counts each row's copies; ranks average (n + 1) / 2."""
    x, y = (F.col(r) - (F.col("n") + 1) / 2.0 for r in ("rx", "ry"))
    return ranked.join(F.broadcast(sizes), keys).groupBy(*keys, "n").agg(
        (F.sum(F.col("c") * x * y) / F.col("n")).alias("cov"), (F.sum(F.col("c") * x * x) / F.col("n")).alias("vx"),
        (F.sum(F.col("c") * y * y) / F.col("n")).alias("vy"))


def _rank_correlation(n: Column, cov: Column, vx: Column, vy: Column) -> Column:
    return F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


def _complete_pairs(rows: DataFrame, columns: list[str], n: int) -> DataFrame:
    """(col_a, col_b, n, rho) of all pairs of ``columns``, none of which lacks a value in any of the ``n`` rows.

    Each column is ranked once. Equal rows are counted first; a row's ranks
    come back together by its position.
    """
    counts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    placed = row_index(counts, columns, "_row")
    cells = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).alias("v")) for i, c in enumerate(columns)])
    long = placed.select("_row", F.col("_copies").alias("c"), F.explode(cells).alias("x")).select("_row", "c", "x.*")
    ranked = long.join(_mean_ranks(long, ["k"], "v", "r"), ["k", "v"])
    wide = ranked.groupBy("_row", "c").agg(*[F.max(F.when(F.col("k") == i, F.col("r"))).alias(f"r{i}")
                                             for i in range(len(columns))])
    middle = [F.col(f"r{i}") - (n + 1) / 2.0 for i in range(len(columns))]
    sums = wide.agg(*[F.sum(F.col("c") * middle[i] * middle[j]).alias(f"s{i}_{j}")
                      for i in range(len(columns)) for j in range(i + 1)])
    pairs = F.array(*[F.struct(F.lit(columns[i]).alias("col_a"), F.lit(columns[j]).alias("col_b"), F.lit(n).cast("bigint").alias("n"), _rank_correlation(
        F.lit(n), F.col(f"s{i}_{j}"), F.col(f"s{i}_{i}"), F.col(f"s{j}_{j}")).alias("rho"))
        for i in range(len(columns)) for j in range(i)])
    return sums.select(F.explode(pairs).alias("p")).select("p.*")


def _gappy_pairs(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(col_a, col_b, n, rho) of each pair over the rows that have both values; every pair has ranks of its own."""
    cells = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("x"), F.col(b).alias("y"))
                      for a, b in pairs])
    long = rows.select(F.explode(cells).alias("c")).select("c.*").filter("x IS NOT NULL AND y IS NOT NULL")
    pair = ["col_a", "col_b"]
    counts = long.groupBy(*pair, "x", "y").agg(F.count(F.lit(1)).alias("c"))
    ranked = counts.join(_mean_ranks(counts, pair, "x", "rx"), [*pair, "x"]).join(
        _mean_ranks(counts, pair, "y", "ry"), [*pair, "y"])
    agg = _rank_moments(ranked, pair, counts.groupBy(*pair).agg(F.sum("c").alias("n")))
    return agg.select(*pair, "n", _rank_correlation(*map(F.col, ("n", "cov", "vx", "vy"))).alias("rho"))


def spearman_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rank correlation for every pair with col_a after col_b, nulls dropped per pair.

    Columns without a gap are ranked once for all of their pairs. Only a pair
    with a gap needs ranks over its own rows.
    """
    rows = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in columns])
    gaps = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    whole = [c for c in columns if not gaps[c]]
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i)]
    gappy = [(a, b) for a, b in pairs if gaps[a] or gaps[b]]
    parts = ([_complete_pairs(rows, whole, gaps["_rows"])] if len(whole) > 1 else []) + ([_gappy_pairs(rows, gappy)] if gappy else [])
    grid = df.sparkSession.createDataFrame(pairs, "col_a STRING, col_b STRING")
    if not parts:
        return grid.select("col_a", "col_b", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("rho"))
    return grid.join(reduce(DataFrame.unionByName, parts), ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rho")


def spearman_with_target(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Rank correlation of each feature with the target (nulls as 0), with Student-t p-values."""
    from depsight.functions.stats import student_t_two_sided
    y = F.coalesce(F.col(target).cast("double"), F.lit(0.0))
    cells = F.array(*[F.struct(F.lit(c).alias("feature"),
                               F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("x"))
                      for c in features])
    long = df.select(y.alias("y"), F.explode(cells).alias("c")).select("c.*", "y")
    counts = long.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("c"))
    ranked = counts.join(_mean_ranks(counts, ["feature"], "x", "rx"), ["feature", "x"]).join(
        _mean_ranks(counts, ["feature"], "y", "ry"), ["feature", "y"])
    agg = _rank_moments(ranked, ["feature"], counts.groupBy("feature").agg(F.sum("c").alias("n")))
    rows = agg.collect()
    out = []
    for r in rows:
        n = int(r["n"])
        ok = n >= 2 and r["vx"] and r["vy"] and r["vx"] > 0 and r["vy"] > 0
        rho = max(-1.0, min(1.0, r["cov"] / math.sqrt(r["vx"] * r["vy"]))) if ok else None
        if rho is None:
            p = None
        elif abs(rho) >= 1.0:
            p = 0.0
        else:
            t = rho * math.sqrt((n - 2) / (1 - rho * rho)) if n > 2 else float("nan")
            p = student_t_two_sided(t, n - 2) if n > 2 else None
        out.append((r["feature"], None if rho is None else float(rho), p, n))
    res = df.sparkSession.createDataFrame(out, "feature STRING, rho DOUBLE, p_value DOUBLE, n BIGINT")
    return res.orderBy(F.col("rho").desc_nulls_last(), "feature")


def _block_kernel_sum(beta2: float):
    @F.pandas_udf("double")
    def kernel(xs: pd.Series, ys: pd.Series, weights: pd.Series) -> pd.Series:
        out = []
        for xa, ya, w in zip(xs, ys, weights):
            a = np.asarray([np.asarray(v, dtype=float) for v in xa])
            b = np.asarray([np.asarray(v, dtype=float) for v in ya])
            sq = (np.sum(a * a, axis=1)[:, None] + np.sum(b * b, axis=1)[None, :] - 2.0 * a @ b.T)
            out.append(float(w) * float(np.sum(np.exp(-beta2 / 2.0 * np.maximum(sq, 0.0)))))
        return pd.Series(out)
    return kernel


def henze_zirkler(df: DataFrame, columns: list[str], block_rows: int = 1024) -> tuple:
    """(n, hz, p_value) of the Henze-Zirkler test on rows with every column present.

    Mean and population covariance come from one aggregate; the driver
    inverts the p x p covariance and whitens rows as an expression. The
    statistic needs the kernel over all row pairs: rows are cut into blocks of
    at most ``block_rows``, and each pair of blocks is summed by one vectorised
    task, so no task holds more than two blocks.
    """
    from depsight.functions.stats import lognormal_upper_tail
    from depsight.operators.causal import hz_parameters

    p = len(columns)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna(how="any")
    for c in columns:
        rows = rows.filter(~F.isnan(c))
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s_{c}") for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"p_{a}_{b}"))
    m = rows.agg(*aggs).collect()[0]
    n = int(m["n"])
    if n < 2:
        return n, None, None
    mean = np.array([m[f"s_{c}"] / n for c in columns])
    cov = np.zeros((p, p))
    for i, a in enumerate(columns):
        for j in range(i, p):
            b = columns[j]
            cov[i, j] = cov[j, i] = m[f"p_{a}_{b}"] / n - mean[i] * mean[j]
    b, mu, si2 = hz_parameters(n, p)
    b2 = b * b
    if np.linalg.matrix_rank(cov) < p:
        hz = 4.0 * n
    else:
        chol = np.linalg.cholesky(np.linalg.inv(cov))
        white = [sum(F.lit(float(chol[i, k])) * (F.col(columns[i]) - F.lit(float(mean[i])))
                     for i in range(p)) for k in range(p)]
        z = rows.select(F.array(*white).alias("z"))
        d_i = F.aggregate("z", F.lit(0.0), lambda acc, v: acc + v * v)
        centre = z.agg(F.sum(F.exp(F.lit(-b2 / (2 * (1 + b2))) * d_i)).alias("s")).collect()[0]["s"]
        indexed = row_index(z, ["z"], "_i").withColumn("block", (F.col("_i") / block_rows).cast("long"))
        blocks = indexed.groupBy("block").agg(F.collect_list("z").alias("zs"))
        n_blocks = (n + block_rows - 1) // block_rows
        spark = df.sparkSession
        ids = spark.range(n_blocks).withColumnRenamed("id", "i")
        grid = ids.join(ids.withColumnRenamed("i", "j"), F.col("i") <= F.col("j"))
        left = blocks.select(F.col("block").alias("i"), F.col("zs").alias("za"))
        right = blocks.select(F.col("block").alias("j"), F.col("zs").alias("zb"))
        pairs = grid.join(left, "i").join(right, "j")
        weight = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.lit(2.0))
        total = pairs.select(_block_kernel_sum(b2)("za", "zb", weight).alias("k")).agg(
            F.sum("k").alias("k")).collect()[0]["k"]
        hz = total / n - 2.0 * (1 + b2) ** (-p / 2) * centre + n * (1 + 2 * b2) ** (-p / 2)
    pmu = math.log(math.sqrt(mu ** 4 / (si2 + mu ** 2)))
    psi = math.sqrt(math.log((si2 + mu ** 2) / mu ** 2))
    return n, float(hz), lognormal_upper_tail(hz, pmu, psi)


def count_profile(df: DataFrame, column: str) -> DataFrame:
    """One row of summary and box-plot numbers: whiskers reach 1.5 quartile ranges, the rest are outliers."""
    q25, median, q75 = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    v = F.col(column).cast("double")
    reach = None if q25 is None else 1.5 * (q75 - q25)
    inside = F.lit(False) if reach is None else v.between(q25 - reach, q75 + reach)
    return df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                  F.lit(q25).cast("double").alias("q25"), F.lit(median).cast("double").alias("median"),
                  F.lit(q75).cast("double").alias("q75"), F.max(v).alias("max"),
                  F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
                  F.count_if(~inside).alias("outliers"))
