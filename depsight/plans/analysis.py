"""Shared stages of the two studies: fits, forests, treatment flags, propensities and matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from depsight.functions import glm
from depsight.operators import assembly, causal, models, profile
from depsight.plans import stages
from depsight.plans.study import Study

DESIGN = ["aggregated_score", *causal.LOG_CONTROLS]
FOREST_FEATURES = [*assembly.RQ2_PRACTICES, *causal.LOG_CONTROLS]
FOREST_OUTCOMES = {"vul_count": "vul_count", "log_mttu": "mttu", "log_mttr": "mttr"}
PREDICT_FEATURES = [*assembly.CONTROLS, "aggregated_score"]


def ols_fits(st: Study) -> dict:
    return st.value("ols", lambda: {t: glm.fit_ols(stages.logged(st), t, DESIGN)
                                    for t in ("log_mttu", "log_mttr")})


def poisson_fit(st: Study) -> glm.Fit:
    return st.value("poisson", lambda: glm.fit_poisson(stages.logged(st), "vul_count", DESIGN))


def nb_fit(st: Study) -> glm.Fit:
    return st.value("nb", lambda: glm.fit_negative_binomial(stages.logged(st), "vul_count", DESIGN))


def gamma_fits(st: Study) -> dict:
    return st.value("gamma", lambda: {t: glm.fit_gamma(stages.logged(st), t, DESIGN)
                                      for t in ("mttu", "mttr")})


def rq2_logged(st: Study) -> DataFrame:
    return st.stage("rq2_logged", lambda: profile.log_features(
        profile.complete_cases(stages.rq2(st)), stages.LOG_COLUMNS))


def forest_rows(st: Study) -> DataFrame:
    """Complete, logged second-study rows with their 70/30 split label."""
    return st.stage("rq2_split", lambda: models.train_test_split(rq2_logged(st), 0.3))


def forest_results(st: Study) -> dict:
    """Per outcome: (importance rows, test R^2, n_train, n_test), fitted once."""
    def build():
        out = {}
        base = forest_rows(st)
        for outcome, raw in FOREST_OUTCOMES.items():
            rows = base if outcome == "vul_count" else base.filter(F.col(raw) > 0)
            data = models.assemble(rows.withColumn("_label", F.col(outcome).cast("double")), FOREST_FEATURES)
            train = F.col("split") == "train"
            sizes = rows.agg(F.count_if(train).alias("train"), F.count_if(~train).alias("test")).first()
            grown = models.forest(FOREST_FEATURES, "_label").fit_each(
                data.withColumns({"model": F.lit(0), "train": train, "scored": ~train})).get(0)
            if grown is None:
                out[outcome] = ([(outcome, f, None) for f in FOREST_FEATURES], None, 0, sizes["test"])
                continue
            r2 = grown.scores.get(False, (None, None))[0]
            out[outcome] = (models.importance_rows(outcome, FOREST_FEATURES, grown), r2, sizes["train"], sizes["test"])
        return out
    return st.value("forests", build)


def importances(st: Study) -> DataFrame:
    rows = [r for imp, _, _, _ in forest_results(st).values() for r in imp]
    return st.spark.createDataFrame(rows, "outcome STRING, feature STRING, importance DOUBLE")


def top_practices(st: Study) -> list[str]:
    return st.value("top_practices", lambda: [r["practice"] for r in models.top_practices(
        importances(st), assembly.RQ2_PRACTICES).collect()])


def rq1_assigned(st: Study) -> DataFrame:
    return st.stage("rq1_assigned", lambda: causal.assign_treatment(
        stages.logged(st), "aggregated_score", quantile=0.75))


def rq2_assigned(st: Study, practices: list[str] | None = None) -> DataFrame:
    chosen = practices if practices is not None else top_practices(st)
    name = "rq2_assigned_" + "_".join(chosen)
    return st.stage(name, lambda: causal.assign_practices(rq2_logged(st), chosen))


def rq2_balanced(st: Study) -> DataFrame:
    return st.stage("rq2_balanced", lambda: causal.balanced_sample(rq2_assigned(st)))


def scored(st: Study) -> DataFrame:
    """Propensity-scored rows of both studies (first study: all rows; second: balanced)."""
    def build():
        cols = ["package_name", "github_repo", "treatment", "treated", "score", *causal.LOG_CONTROLS,
                *assembly.CONTROLS, *causal.OUTCOMES]
        rows = rq1_assigned(st).select(*cols).unionByName(rq2_balanced(st).select(*cols))
        return causal.propensity_scores(rows)
    return st.stage("scored", build)


def pairs(st: Study) -> DataFrame:
    return st.stage("pairs_matched", lambda: causal.caliper_match(scored(st)))


def matched(st: Study) -> DataFrame:
    return st.stage("matched_rows", lambda: causal.matched_rows(scored(st), pairs(st)))


def rq1_matched(st: Study) -> DataFrame:
    return matched(st).filter(F.col("treatment") == "aggregated_score")


def rq2_matched(st: Study) -> DataFrame:
    return matched(st).filter(F.col("treatment") != "aggregated_score")


def effects(st: Study) -> DataFrame:
    """Exact effects and 2000-replicate bootstrap intervals per treatment and outcome."""
    def build():
        long = causal.outcome_rows(matched(st))
        ci, reps = causal.bootstrap_effect(long, ["treatment", "outcome"], 2000, 42)
        from depsight.sources import sinks
        sinks.write_table(reps, st.folder("bootstrap_replicates"))
        return ci
    return st.stage("effects", build)


def practice_effect_cells(st: Study) -> DataFrame:
    """Second-study effects with zero lags removed after matching."""
    def build():
        long = causal.outcome_rows(rq2_matched(st), positive_lags=True)
        ci, reps = causal.bootstrap_effect(long, ["treatment", "outcome"], 2000, 42)
        from depsight.sources import sinks
        sinks.write_table(reps, st.folder("practice_bootstrap_replicates"))
        return ci
    return st.stage("practice_effects", build)
