"""Regression and prediction: count, lag and practice models; forests and their importances.

Fits run through ``depsight.functions.glm`` (one Spark aggregate per
iteration) or ``depsight.functions.forest``. Coefficient tables, fit statistics and importances are
small result tables built from the fitted values.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from depsight.functions import glm
from depsight.functions.forest import Forest, Grown
from depsight.functions.ordering import column_quantiles
from depsight.functions.stats import (normal_quantile, normal_two_sided, student_t_quantile,
                                      student_t_two_sided)

log = logging.getLogger(__name__)

TERM_SCHEMA = ("target STRING, term STRING, estimate DOUBLE, std_error DOUBLE, statistic DOUBLE, "
               "p_value DOUBLE, ci_low DOUBLE, ci_high DOUBLE, n BIGINT")
Z95 = 1.959964


def _f(x) -> float | None:
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) or math.isinf(x) else x


def term_rows(target: str, fit: glm.Fit, dist: str = "normal") -> list[tuple]:
    """(target, term, estimate, se, statistic, p, ci_low, ci_high, n) per coefficient."""
    rows = []
    df_resid = fit.n - len(fit.beta)
    q = Z95 if dist == "normal" else (student_t_quantile(0.975, df_resid) if df_resid > 0 else float("nan"))
    for i, term in enumerate(fit.terms):
        est = float(fit.beta[i])
        se = None
        if fit.cov is not None and fit.cov[i, i] >= 0:
            se = math.sqrt(fit.cov[i, i])
        if se is None or se == 0 or math.isnan(se):
            stat = p = lo = hi = None
        else:
            stat = est / se
            p = normal_two_sided(stat) if dist == "normal" else student_t_two_sided(stat, df_resid)
            lo, hi = est - q * se, est + q * se
        rows.append((target, term, _f(est), _f(se), _f(stat), _f(p), _f(lo), _f(hi), int(fit.n)))
    return rows


def term_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TERM_SCHEMA)


def aic(loglik: float | None, p: int) -> float | None:
    if loglik is None or loglik != loglik:
        return None
    return -2.0 * loglik + 2.0 * p


def overdispersion_row(fit: glm.Fit, threshold: float = 1.5) -> tuple:
    n = fit.n
    p = len(fit.beta)
    chi2 = fit.extra.get("pearson_chi2")
    disp = chi2 / (n - p) if chi2 is not None and n > p else None
    return (n, _f(chi2), _f(disp), None if disp is None else bool(disp > threshold))


def select_by_aic(ols: dict[str, glm.Fit], gamma: dict[str, glm.Fit]) -> list[tuple]:
    """Per lag outcome: OLS on the logged lag if its AIC is strictly lower (MTTU only), else Gamma."""
    rows = []
    for outcome in ("mttu", "mttr"):
        o, g = ols[outcome], gamma[outcome]
        a_o, a_g = aic(o.loglik, len(o.beta)), aic(g.loglik, len(g.beta))
        if outcome == "mttu" and a_o is not None and a_g is not None and a_o < a_g:
            chosen = "ols"
        else:
            chosen = "gamma"
        rows.append((outcome, _f(a_o), _f(a_g), int(o.n), int(g.n), chosen, False))
    return rows


AIC_SCHEMA = ("outcome STRING, aic_ols DOUBLE, aic_gamma DOUBLE, n_ols BIGINT, n_gamma BIGINT, "
              "chosen STRING, comparable BOOLEAN")


def regression_table(terms: DataFrame) -> DataFrame:
    """Estimates with percent effects (exp(b) - 1) * 100 and their bounds."""
    def pct(c):
        return (F.exp(F.col(c)) - 1) * 100
    return terms.select("outcome", "term", "model", "estimate", "ci_low", "ci_high", "p_value",
                        pct("estimate").alias("pct_effect"), pct("ci_low").alias("pct_low"),
                        pct("ci_high").alias("pct_high"))


def uniform(seed: int, *cols) -> "F.Column":
    """A value in [0, 1) fixed by the seed and the key columns (independent of partitioning)."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def train_test_split(df: DataFrame, test_size: float, seed: int = 42,
                     keys: tuple[str, ...] = ("package_name", "github_repo")) -> DataFrame:
    """Label every row train or test by a seeded hash of its key."""
    u = uniform(seed, *[F.col(k) for k in keys])
    return df.withColumn("split", F.when(u < test_size, "test").otherwise("train"))


def impute_and_log(df: DataFrame, features: list[str]) -> DataFrame:
    """Fill gaps with exact training medians, then ln(1 + x); a value <= -1 gives null."""
    medians = column_quantiles(df.filter(F.col("split") == "train"), features, [0.5])
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c][0]).cast("double")) for c in features}
    return df.withColumns({c: F.when(x > -1, F.log1p(x)) for c, x in filled.items()})


#: Setting that names how many partitions, and so tasks, a forest is fitted in.
FOREST_PARTITIONS = "spark.depsight.forestPartitions"


def forest(features: list[str], label: str, trees: int = 100, seed: int = 42, depth: int = 30, bins: int = 64) -> Forest:
    """Random forest of full-depth trees on all features."""
    return Forest(features, label, trees, seed, depth, bins)


def assemble(df: DataFrame, features: list[str], keys: tuple[str, ...] = ("package_name", "github_repo"),
             partitions: int | None = None) -> DataFrame:
    """Rows with all features filled, in a layout that depends only on the rows themselves.

    A forest draws its bootstrap by the rows' place, so its fit depends on how
    rows are laid out. Rows are hash-partitioned by key into a fixed number of
    partitions and sorted within each, so the same rows always give the same
    forest whatever order a shuffle delivered them in. The number is
    ``partitions``, or the session's ``FOREST_PARTITIONS`` setting, or 16:
    raise it with the cluster, and keep it for forests to be compared. Every row
    is kept: a feature without a value, such as the log of a negative
    staleness, counts as 0.
    """
    order = [*keys, *[c for c, t in df.dtypes
                      if c not in keys and not t.startswith(("array", "map", "struct", "vector"))]]
    partitions = partitions or int(df.sparkSession.conf.get(FOREST_PARTITIONS, "16"))
    laid_out = df.repartition(partitions, *[F.col(k) for k in keys]).sortWithinPartitions(*order)
    return laid_out.withColumns({f: F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(0.0))
                                 for f in features})


def fold_scores(df: DataFrame, features: list[str], label: str, fold_col: str, metric: str,
                folds: int = 5, trees: int = 100, seed: int = 42) -> list[float]:
    """Train on all folds but one, score on the held-out fold, for each fold; all folds' forests grow together."""
    each = assemble(df, features).withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    held_out = F.col(fold_col) == F.col("model")
    grown = forest(features, label, trees, seed).fit_each(each.withColumns({"train": ~held_out, "scored": held_out}))
    vals = [grown[k].scores.get(False, (None, None))[metric != "r2"] for k in sorted(grown)]
    return [float(v) for v in vals if v is not None]


def contiguous_folds(df: DataFrame, order: list[str], folds: int = 5) -> DataFrame:
    """Fold number by position in ``order``: contiguous blocks whose sizes differ by at most one."""
    from depsight.functions.ordering import row_index
    n = df.count()
    idx = row_index(df, order, "_pos")
    base, extra = divmod(n, folds)
    # the first ``extra`` folds hold base + 1 rows
    cut = extra * (base + 1)
    fold = F.when(F.col("_pos") < cut, (F.col("_pos") / F.lit(max(base + 1, 1))).cast("int")).otherwise(
        (F.lit(extra) + ((F.col("_pos") - cut) / F.lit(max(base, 1))).cast("int")))
    return idx.withColumn("fold", fold).drop("_pos")


def shuffled_folds(df: DataFrame, seed: int = 42, folds: int = 5,
                   keys: tuple[str, ...] = ("package_name", "github_repo")) -> DataFrame:
    u = uniform(seed + 1, *[F.col(k) for k in keys])
    return df.withColumn("fold", F.floor(u * folds).cast("int"))


def capped_trees(model: Grown) -> int:
    """How many trees of a fitted forest were stopped by the depth limit and may not be fully grown."""
    return sum(depth >= model.max_depth for depth in model.depths)


def importance_rows(outcome: str, features: list[str], model: Grown) -> list[tuple]:
    """(outcome, feature, share) of every feature; warns of trees that the depth limit stopped."""
    if capped := capped_trees(model):
        log.warning("%s: %d of %d trees reach the depth limit of %d", outcome, capped, len(model.depths), model.max_depth)
    imp = model.importances
    total = float(np.sum(imp))
    return [(outcome, f, float(imp[i]) / total if total > 0 else 0.0) for i, f in enumerate(features)]


def rank_importances(imp: DataFrame) -> DataFrame:
    """Dense rank, running sum and running share of importances per outcome."""
    order = Window.partitionBy("outcome").orderBy(F.col("importance").desc(), "feature")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("importance").over(Window.partitionBy("outcome"))
    return imp.select("outcome", "feature", "importance",
                      F.dense_rank().over(Window.partitionBy("outcome").orderBy(F.desc("importance")))
                      .cast("int").alias("rank"),
                      F.sum("importance").over(running).alias("cumulative"),
                      F.try_divide(F.sum("importance").over(running), total).alias("cumulative_share"))


def top_practices(imp: DataFrame, practices: list[str], threshold: float = 0.8) -> DataFrame:
    """Practices kept while the share before them is under ``threshold``, for any outcome.

    The first of an outcome is always kept, and it alone where no practice has any importance.
    """
    p = imp.filter(F.col("feature").isin(*practices))
    total = F.sum("importance").over(Window.partitionBy("outcome"))
    p = p.withColumn("share", F.when(total > 0, F.col("importance") / total).otherwise(F.lit(0.0)))
    order = Window.partitionBy("outcome").orderBy(F.col("share").desc(), "feature")
    before = F.coalesce(F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    kept = p.withColumn("before", before).withColumn("total", total).withColumn(
        "place", F.row_number().over(order)).filter(
        (F.col("place") == 1) | ((F.col("before") < threshold) & (F.col("total") > 0)))
    return kept.select(F.col("feature").alias("practice")).distinct().orderBy("practice")


def practice_coefficient_rows(fit: glm.Fit) -> list[tuple]:
    rows = []
    for r in term_rows("vul_count", fit, dist="t"):
        if r[1] == "const":
            continue
        rows.append((r[1], r[2], r[3], r[5], None if r[5] is None else bool(r[5] < 0.05)))
    return sorted(rows, key=lambda r: r[0])
