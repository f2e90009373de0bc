"""Jobs for the regression models, forests, matching and treatment effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from depsight.functions import glm
from depsight.operators import assembly, causal, models, profile
from depsight.plans import analysis as A
from depsight.plans import stages
from depsight.plans.study import Study


def _st(spark: SparkSession, root: str) -> Study:
    return Study.of(spark, root)


def fit_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of logged update and remediation lag on score and logged controls."""
    st = _st(spark, root)
    rows = [r for t, fit in A.ols_fits(st).items() for r in models.term_rows(t, fit, "t")]
    return models.term_table(spark, rows)


def fit_poisson(spark: SparkSession, root: str) -> DataFrame:
    """Poisson regression of vulnerability count."""
    return models.term_table(spark, models.term_rows("vul_count", A.poisson_fit(_st(spark, root))))


def overdispersion(spark: SparkSession, root: str, threshold: float = 1.5) -> DataFrame:
    """Pearson dispersion of the Poisson fit and whether it exceeds ``threshold``."""
    row = models.overdispersion_row(A.poisson_fit(_st(spark, root)), threshold)
    return spark.createDataFrame([row], "n BIGINT, pearson_chi2 DOUBLE, dispersion DOUBLE, "
                                        "overdispersed BOOLEAN")


def fit_negative_binomial(spark: SparkSession, root: str) -> DataFrame:
    """Negative binomial regression of vulnerability count with estimated dispersion."""
    return models.term_table(spark, models.term_rows("vul_count", A.nb_fit(_st(spark, root))))


def fit_gamma(spark: SparkSession, root: str) -> DataFrame:
    """Gamma regression with log link of positive update and remediation lags."""
    rows = [r for t, fit in A.gamma_fits(_st(spark, root)).items() for r in models.term_rows(t, fit)]
    return models.term_table(spark, rows)


def select_by_aic(spark: SparkSession, root: str) -> DataFrame:
    """Model choice per lag outcome by AIC."""
    st = _st(spark, root)
    ols = {"mttu": A.ols_fits(st)["log_mttu"], "mttr": A.ols_fits(st)["log_mttr"]}
    return spark.createDataFrame(models.select_by_aic(ols, A.gamma_fits(st)), models.AIC_SCHEMA)


def regression_table(spark: SparkSession, root: str) -> DataFrame:
    """The three outcome models side by side with percent effects."""
    st = _st(spark, root)
    choice = {r["outcome"]: r["chosen"] for r in select_by_aic(spark, root).collect()}
    rows = [("vul_count", "negative_binomial", r) for r in models.term_rows("vul_count", A.nb_fit(st))
            if r[1] != "alpha"]
    if choice.get("mttu") == "ols":
        rows += [("mttu", "ols", r) for r in models.term_rows("log_mttu", A.ols_fits(st)["log_mttu"], "t")]
    else:
        rows += [("mttu", "gamma", r) for r in models.term_rows("mttu", A.gamma_fits(st)["mttu"])]
    rows += [("mttr", "gamma", r) for r in models.term_rows("mttr", A.gamma_fits(st)["mttr"])]
    table = spark.createDataFrame(
        [(o, m, r[1], r[2], r[6], r[7], r[5]) for o, m, r in rows],
        "outcome STRING, model STRING, term STRING, estimate DOUBLE, ci_low DOUBLE, ci_high DOUBLE, "
        "p_value DOUBLE")
    return models.regression_table(table)


def practice_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """OLS of vulnerability count on eleven practices, downloads and repo age (nulls as 0)."""
    feats = [*assembly.RQ2_PRACTICES, "package_total_downloads", "github_repo_age_in_years"]
    rows = stages.rq2(_st(spark, root)).select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats + ["vul_count"]])
    fit = glm.fit_ols(rows, "vul_count", feats)
    return spark.createDataFrame(models.practice_coefficient_rows(fit),
                                 "term STRING, coefficient DOUBLE, std_error DOUBLE, p_value DOUBLE, "
                                 "significant BOOLEAN")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 70/30 split of the second-study rows."""
    return models.train_test_split(stages.rq2(_st(spark, root)), 0.3).select(
        "package_name", "github_repo", "split")


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Forest per outcome with test R^2 and impurity importances."""
    out = []
    for outcome, (imp, r2, n_train, n_test) in A.forest_results(_st(spark, root)).items():
        out += [(o, f, i, r2, n_train, n_test) for o, f, i in imp]
    return spark.createDataFrame(out, "outcome STRING, feature STRING, importance DOUBLE, "
                                      "test_r2 DOUBLE, n_train BIGINT, n_test BIGINT")


def rank_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importances ranked per outcome with running sums and shares."""
    return models.rank_importances(A.importances(_st(spark, root)))


def top_practices(spark: SparkSession, root: str) -> DataFrame:
    """Practices that together explain 80% of practice importance for any outcome."""
    return models.top_practices(A.importances(_st(spark, root)), assembly.RQ2_PRACTICES)


def _prediction_rows(st: Study) -> DataFrame:
    def build():
        split = models.train_test_split(stages.final(st), 0.2).filter(F.col("vul_count").isNotNull())
        return models.impute_and_log(split, A.PREDICT_FEATURES)
    return st.stage("prediction_rows", build)


def impute_and_log(spark: SparkSession, root: str) -> DataFrame:
    """Training-median imputation and log1p of the seven prediction features."""
    rows = _prediction_rows(_st(spark, root))
    return rows.select("package_name", "github_repo", "split", *A.PREDICT_FEATURES)


def _prediction(st: Study):
    def build():
        rows = _prediction_rows(st).withColumn("_label", F.col("vul_count").cast("double"))
        train = F.col("split") == "train"
        data = models.assemble(rows, A.PREDICT_FEATURES)
        grown = models.forest(A.PREDICT_FEATURES, "_label").fit_each(
            data.withColumns({"model": F.lit(0), "train": train, "scored": F.lit(True)}))[0]
        (train_r2, _), (test_r2, test_mae) = (grown.scores.get(side, (None, None)) for side in (True, False))
        folds = models.shuffled_folds(rows.filter(train))
        cv = models.fold_scores(folds, A.PREDICT_FEATURES, "_label", "fold", "mae")
        imp = models.importance_rows("vul_count", A.PREDICT_FEATURES, grown)
        sizes = rows.agg(F.count_if(train).alias("train"), F.count_if(~train).alias("test")).first()
        return sizes["train"], sizes["test"], cv, train_r2, test_mae, test_r2, imp
    return st.value("prediction", build)


def predict_vulnerabilities(spark: SparkSession, root: str) -> DataFrame:
    """Baseline forest for vulnerability count with cross-validated and held-out error."""
    n_train, n_test, cv, train_r2, test_mae, test_r2, imp = _prediction(_st(spark, root))
    cv_mae = sum(cv) / len(cv) if cv else None
    return spark.createDataFrame(
        [(n_train, n_test, cv_mae, train_r2, test_mae, test_r2, [(f, i) for _, f, i in imp])],
        "n_train BIGINT, n_test BIGINT, cv_mae DOUBLE, train_r2 DOUBLE, test_mae DOUBLE, test_r2 DOUBLE, "
        "importances ARRAY<STRUCT<feature: STRING, importance: DOUBLE>>")


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold scores: contiguous-fold R^2 per forest outcome, shuffled-fold MAE for prediction.

    Mean and spread are null where a fold has no score, such as one without rows.
    """
    st = _st(spark, root)

    def build():
        out = []
        base = A.forest_rows(st).filter(F.col("split") == "train")
        for outcome, raw in A.FOREST_OUTCOMES.items():
            rows = base if outcome == "vul_count" else base.filter(F.col(raw) > 0)
            rows = rows.withColumn("_label", F.col(outcome).cast("double"))
            folded = models.contiguous_folds(rows, ["package_name", "github_repo"])
            out.append((f"forest_{outcome}", "r2",
                        models.fold_scores(folded, A.FOREST_FEATURES, "_label", "fold", "r2")))
        out.append(("predict_vulnerabilities", "mae", _prediction(st)[2]))
        return out
    rows = []
    for model, metric, scores in st.value("cross_validate", build):
        if len(scores) == 5:
            mean = sum(scores) / len(scores)
            std = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5
        else:
            mean = std = None
        rows.append((model, metric, 5, mean, std))
    return spark.createDataFrame(rows, "model STRING, metric STRING, folds INT, fold_mean DOUBLE, "
                                       "fold_std DOUBLE")


ASSIGN_COLUMNS = ["package_name", "github_repo", "treatment", "score", "treated"]


def assign_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Treatment flags: aggregate score at its 75th percentile, top practices at 5."""
    st = _st(spark, root)
    return A.rq1_assigned(st).select(*ASSIGN_COLUMNS).unionByName(
        A.rq2_assigned(st).select(*ASSIGN_COLUMNS))


def treatment_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class sizes and imbalance of all eleven practices."""
    st = _st(spark, root)
    return causal.treatment_balance(A.rq2_assigned(st, assembly.RQ2_PRACTICES))


def balanced_sample(spark: SparkSession, root: str) -> DataFrame:
    """Second-study rows down-sampled to equal classes per top practice."""
    return A.rq2_balanced(_st(spark, root)).select(*ASSIGN_COLUMNS)


def propensity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Propensity of treatment per package and treatment."""
    return A.scored(_st(spark, root)).select("package_name", "github_repo", "treatment", "treated",
                                             "propensity")


def caliper_match(spark: SparkSession, root: str) -> DataFrame:
    """One-to-one caliper matches per treatment."""
    return A.pairs(_st(spark, root))


def covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """Standardised mean differences of the logged controls before and after matching."""
    st = _st(spark, root)
    return causal.covariate_balance(A.scored(st), A.matched(st))


def average_treatment_effect(spark: SparkSession, root: str) -> DataFrame:
    """Matched treated minus matched control mean per treatment and outcome."""
    st = _st(spark, root)
    means = causal.effect_means(causal.outcome_rows(A.matched(st)), ["treatment", "outcome"])
    npairs = A.pairs(st).groupBy("treatment").agg(F.count(F.lit(1)).alias("pairs"))
    ok = (F.col("n_t") > 0) & (F.col("n_c") > 0)
    means = causal.every_outcome(means, A.scored(st))
    return means.join(npairs, "treatment", "left").select(
        "treatment", "outcome", F.when(ok, F.col("ate")).alias("ate"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))


def bootstrap_effect(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap intervals and significance of every matched effect; replicates kept as a table."""
    st = _st(spark, root)
    e = causal.every_outcome(A.effects(st), A.scored(st))
    ok = (F.col("n_t") > 0) & (F.col("n_c") > 0)
    return e.select("treatment", "outcome", F.when(ok, F.col("ate")).alias("ate"), "ci_low", "ci_high",
                    "significant", F.coalesce("replicates", F.lit(0)).cast("int").alias("replicates"))


def tercile_effects(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate-score effects within terciles of each raw control."""
    st = _st(spark, root)

    def build():
        long = causal.tercile_rows(A.rq1_matched(st), assembly.CONTROLS)
        ci, _ = causal.bootstrap_effect(long, ["control", "tercile", "outcome"], 1000, 42)
        return causal.effects_table(ci)
    res = st.stage("tercile_effects", build)
    grid = spark.createDataFrame([(c, t, o) for c in assembly.CONTROLS for t in ("Low", "Mid", "High")
                                  for o in causal.OUTCOMES], "control STRING, tercile STRING, outcome STRING")
    out = grid.join(res, ["control", "tercile", "outcome"], "left")
    return out.select("control", "tercile", "outcome",
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("n"), "ate", "ci_low", "ci_high",
                      "significant")


def matched_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Count and lag models refitted on the first study's matched rows."""
    st = _st(spark, root)
    rows = A.rq1_matched(st).withColumn("aggregated_score", F.col("score")).select(
        *A.DESIGN, *causal.OUTCOMES)
    out = models.term_rows("vul_count", glm.fit_negative_binomial(rows, "vul_count", A.DESIGN))
    for t in ("mttu", "mttr"):
        out += models.term_rows(t, glm.fit_gamma(rows, t, A.DESIGN))
    return models.term_table(spark, out)


def practice_effects(spark: SparkSession, root: str) -> DataFrame:
    """Matched effect of each top practice on each outcome, zero lags removed after matching."""
    st = _st(spark, root)
    cells = A.practice_effect_cells(st)
    npairs = A.pairs(st).groupBy("treatment").agg(F.count(F.lit(1)).alias("pairs"))
    grid = spark.createDataFrame([(p, o) for p in A.top_practices(st) for o in causal.OUTCOMES],
                                 "treatment STRING, outcome STRING")
    out = grid.join(cells, ["treatment", "outcome"], "left").join(npairs, "treatment", "left")
    out = out.withColumn("rows", F.coalesce("rows", F.lit(0))).withColumn(
        "n_t", F.coalesce("n_t", F.lit(0))).withColumn("n_c", F.coalesce("n_c", F.lit(0)))
    out = causal.effects_table(out, min_rows=20)
    pairs = F.coalesce("pairs", F.lit(0)).cast("bigint")
    return out.select(F.col("treatment").alias("practice"), "outcome", F.col("rows").cast("bigint"),
                      pairs.alias("pairs"), "ate", "ci_low", "ci_high", "significant",
                      (pairs < 30).alias("low_pairs"))


def matching_report(spark: SparkSession, root: str) -> DataFrame:
    """Class sizes, pairs, match rate and matched rows with positive lags per treatment."""
    st = _st(spark, root)
    assigned = A.rq1_assigned(st).select(*ASSIGN_COLUMNS).unionByName(
        A.rq2_assigned(st).select(*ASSIGN_COLUMNS))
    sizes = assigned.groupBy("treatment").agg(F.count_if(F.col("treated") == 1).alias("treated"),
                                              F.count_if(F.col("treated") == 0).alias("control"),
                                              F.count(F.lit(1)).alias("all_rows"))
    balanced = A.rq2_balanced(st).groupBy("treatment").agg(F.count(F.lit(1)).alias("balanced"))
    npairs = A.pairs(st).groupBy("treatment").agg(F.count(F.lit(1)).alias("pairs"))
    pos = A.matched(st).groupBy("treatment").agg(F.count_if(F.col("mttu") > 0).alias("mttu_pos"),
                                                 F.count_if(F.col("mttr") > 0).alias("mttr_pos"))
    out = (sizes.join(balanced, "treatment", "left").join(npairs, "treatment", "left")
           .join(pos, "treatment", "left"))
    pairs = F.coalesce("pairs", F.lit(0))
    is_rq1 = F.col("treatment") == "aggregated_score"
    denom = F.when(is_rq1, F.col("treated")).otherwise(F.least("treated", "control"))
    return out.select("treatment", F.col("treated").cast("bigint"), F.col("control").cast("bigint"),
                      F.when(is_rq1, F.col("all_rows")).otherwise(F.coalesce("balanced", F.lit(0)))
                      .cast("bigint").alias("balanced_size"),
                      pairs.cast("bigint").alias("pairs"),
                      F.when(denom > 0, pairs / denom).alias("match_rate"),
                      F.coalesce("mttu_pos", F.lit(0)).cast("bigint").alias("mttu_pos"),
                      F.coalesce("mttr_pos", F.lit(0)).cast("bigint").alias("mttr_pos"))


def effect_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Practice-by-outcome grid of effects, bounds (4 decimals), significance and pairs."""
    eff = practice_effects(spark, root)
    cols = []
    for o in causal.OUTCOMES:
        cell = F.col("outcome") == o
        cols += [F.max(F.when(cell, F.bround("ate", 4))).alias(f"{o}_effect"),
                 F.max(F.when(cell, F.bround("ci_low", 4))).alias(f"{o}_ci_low"),
                 F.max(F.when(cell, F.bround("ci_high", 4))).alias(f"{o}_ci_high"),
                 F.max(F.when(cell, F.col("significant"))).alias(f"{o}_significant"),
                 F.max(F.when(cell, F.col("pairs"))).alias(f"{o}_pairs")]
    return eff.groupBy("practice").agg(*cols)


def sample_size_funnel(spark: SparkSession, root: str, benchmark_n: int = 145817) -> DataFrame:
    """Rows at each first-study stage, lag-positive rows, share dropped and ratio to a benchmark."""
    st = _st(spark, root)
    assigned = A.rq1_assigned(st)
    stage_rows = [("loaded", stages.rq1(st)), ("filtered", stages.complete(st)),
                  ("treated", assigned.filter(F.col("treated") == 1)),
                  ("control", assigned.filter(F.col("treated") == 0)),
                  ("matched", A.rq1_matched(st))]
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("mttu") > 0).alias("rows_mttu_pos"),
                    F.count_if(F.col("mttr") > 0).alias("rows_mttr_pos")).select(F.lit(name).alias("stage"), "*")
             for name, df in stage_rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    loaded = stages.rq1(st).agg(F.count(F.lit(1)).alias("_loaded")).withColumn("_k", F.lit(1))
    out = out.withColumn("_k", F.lit(1)).join(F.broadcast(loaded), "_k")
    ratio = F.lit(None).cast("double") if benchmark_n == 0 else F.col("rows") / F.lit(float(benchmark_n))
    return out.select("stage", F.col("rows").cast("bigint"), F.col("rows_mttu_pos").cast("bigint"),
                      F.col("rows_mttr_pos").cast("bigint"),
                      F.when(F.col("_loaded") > 0, 1 - F.col("rows") / F.col("_loaded")).alias("share_dropped"),
                      ratio.alias("ratio_to_benchmark"))


def rq1_aggregate_score_study(spark: SparkSession, root: str) -> DataFrame:
    """Whole first study as one tidy table: model terms, matched effects and tercile effects."""
    reg = regression_table(spark, root).select(
        F.lit("model").alias("section"), F.col("outcome"), F.col("term").alias("item"),
        F.col("estimate"), "ci_low", "ci_high", "p_value", F.lit(None).cast("boolean").alias("significant"))
    eff = bootstrap_effect(spark, root).filter(F.col("treatment") == "aggregated_score").select(
        F.lit("matched_effect").alias("section"), "outcome", F.col("treatment").alias("item"),
        F.col("ate").alias("estimate"), "ci_low", "ci_high", F.lit(None).cast("double").alias("p_value"),
        "significant")
    ter = tercile_effects(spark, root).select(
        F.lit("tercile_effect").alias("section"), "outcome",
        F.concat_ws(":", "control", "tercile").alias("item"), F.col("ate").alias("estimate"), "ci_low",
        "ci_high", F.lit(None).cast("double").alias("p_value"), "significant")
    return reg.unionByName(eff).unionByName(ter)


def rq2_practice_study(spark: SparkSession, root: str) -> DataFrame:
    """Whole second study as one tidy table: ranked importances and practice effects."""
    imp = rank_importances(spark, root).select(
        F.lit("importance").alias("section"), F.col("outcome"), F.col("feature").alias("item"),
        F.col("importance").alias("estimate"), F.lit(None).cast("double").alias("ci_low"),
        F.lit(None).cast("double").alias("ci_high"), F.lit(None).cast("boolean").alias("significant"))
    eff = practice_effects(spark, root).select(
        F.lit("practice_effect").alias("section"), "outcome", F.col("practice").alias("item"),
        F.col("ate").alias("estimate"), "ci_low", "ci_high", "significant")
    return imp.unionByName(eff)


def propensity_overlap(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of propensity scores of each treatment's treated and control rows before matching."""
    rows = A.scored(_st(spark, root)).select(F.concat_ws("|", "treated", "treatment").alias("cell"), "propensity")
    return profile.histogram(rows, "propensity", bins, by="cell").select(
        F.expr("substring(grp, 3)").alias("treatment"), F.expr("left(grp, 1)").cast("int").alias("treated"),
        "bin", "lower", "upper", "count", "density")


def effect_distribution(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of the bootstrap draws behind each matched effect."""
    st = _st(spark, root)
    A.effects(st)
    draws = spark.read.parquet(st.folder("bootstrap_replicates"))
    if "effect" not in draws.columns:  # nothing was matched
        return spark.createDataFrame([], "treatment STRING, outcome STRING, bin INT, lower DOUBLE, upper DOUBLE, count BIGINT")
    rows = draws.select(F.concat_ws("|", "outcome", "treatment").alias("cell"), "effect")
    return profile.histogram(rows, "effect", bins, by="cell").select(
        F.expr("substring_index(grp, '|', -1)").alias("treatment"), F.expr("substring_index(grp, '|', 1)").alias("outcome"),
        "bin", "lower", "upper", "count")
