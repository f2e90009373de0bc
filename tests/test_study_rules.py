"""Rules of the study jobs on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from depsight.functions import glm
from depsight.functions.ordering import exact_quantiles
from depsight.functions.versions import version_key, version_sort_key
from depsight.operators import causal, cohort, lag, models, names, scorecard
from depsight.plans import cohort_jobs, stages, stream_jobs
from depsight.plans.study import Study
from depsight.session import STATE_SETTING, ship_package
from depsight.sources import jsonlog, sinks
from depsight.streaming import incremental


def test_versions_with_long_numbers_keep_their_order():
    ordered = ["0.9", "1.0.dev20230101120000", "1.0.dev20230102120000", "1.0", "1.10", "20230101120000", "20230102120000"]
    keys = [version_sort_key(v) for v in ordered]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)


def test_quantiles_match_numpy(spark):
    rng = random.Random(5)
    values = [rng.choice([0.0, 1.5, rng.random() * 100]) for _ in range(501)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double")
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    assert exact_quantiles(df, "v", shares) == pytest.approx(list(np.quantile(values, shares)))
    assert exact_quantiles(df.filter("v < 0"), "v", [0.5]) == [None]


def test_equal_importances_share_a_rank(spark):
    imp = spark.createDataFrame([("o", "a", 0.5), ("o", "b", 0.25), ("o", "c", 0.25)],
                                "outcome string, feature string, importance double")
    assert {r.feature: r.rank for r in models.rank_importances(imp).collect()} == {"a": 1, "b": 2, "c": 2}


def test_first_practice_is_kept_without_importances(spark):
    rows = [("x", "a", 0.0), ("x", "b", 0.0), ("y", "c", 0.5), ("y", "d", 0.25), ("y", "e", 0.125), ("y", "f", 0.125)]
    imp = spark.createDataFrame(rows, "outcome string, feature string, importance double")
    assert [r.practice for r in models.top_practices(imp, list("abcdef")).collect()] == ["a", "c", "d", "e"]


def _units(spark, n=40):
    rng = random.Random(1)
    return spark.createDataFrame(
        [(f"p{i}", f"r{i}", "t", i % 2, *[None if i == 3 else rng.random() for _ in causal.LOG_CONTROLS]) for i in range(n)],
        "package_name string, github_repo string, treatment string, treated int, "
        + ", ".join(f"{c} double" for c in causal.LOG_CONTROLS))


def test_every_row_has_a_propensity_and_keeps_its_covariates(spark):
    rows = causal.propensity_scores(_units(spark)).toPandas()
    assert len(rows) == 40 and rows.propensity.between(0, 1, inclusive="neither").all()
    assert rows[causal.LOG_CONTROLS].isna().all(axis=1).sum() == 1


def test_treatment_without_pairs_keeps_its_rows(spark):
    rows = _units(spark)
    balance = causal.covariate_balance(rows, rows.limit(0)).collect()
    assert len(balance) == 2 * len(causal.LOG_CONTROLS)
    assert all(r.smd == 0 and r.balanced for r in balance if r.stage == "after")
    nothing = spark.createDataFrame([], "treatment string, outcome string, ate double")
    assert {r.outcome for r in causal.every_outcome(nothing, rows).collect()} == set(causal.OUTCOMES)


def test_least_squares_does_not_depend_on_units(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.integers(0, 1_600_000_000, 200).astype(float), rng.random(200)])
    y = 3 + 2e-9 * x[:, 0] - x[:, 1] + rng.normal(0, 0.1, 200)
    fit = glm.fit_ols(spark.createDataFrame([(float(c), *map(float, r)) for c, r in zip(y, x)], "y double, a double, b double"), "y", ["a", "b"])
    design = np.column_stack([np.ones(200), x])
    beta, rest = np.linalg.lstsq(design, y, rcond=None)[:2]
    rows = {r[1]: r for r in models.term_rows("y", fit, "t")}
    unit = np.abs(design).max(axis=0)
    error = np.sqrt(np.diag(np.linalg.inv((design / unit).T @ (design / unit))) * rest[0] / 197) / unit
    assert [rows[t][2] for t in ("const", "a", "b")] == pytest.approx(list(beta), rel=1e-6)
    assert [rows[t][3] for t in ("const", "a", "b")] == pytest.approx(list(error), rel=1e-6)


def test_lines_without_any_object_count_as_malformed(spark):
    # made up for the test: one good line, one with trailing garbage, one cut off, one blank
    lines = ['{"status": "success"}', '{"status": "failed"} }}', '{"status": "succ', " "]
    log = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "source_file string, line_no long, line string")
    split = jsonlog.split_lines(log)
    assert jsonlog.malformed_segments(split).first().malformed == 2
    assert jsonlog.entries_of(split).count() == 2


def test_scan_with_only_unknown_checks_keeps_its_row(spark):
    day = dt.date(2024, 1, 1)
    long = spark.createDataFrame([(day, "github.com/A/b", 5.0, "New-Check", 3), (day, "a/c", 6.0, "License", 2), (day, "a/c", 6.0, "License", 4)],
                                 "scorecard_date date, repo_name string, aggregate_score double, check_name string, check_score long")
    rows = {r.repo_name: r.License for r in scorecard.scorecard_wide(long).collect()}
    assert rows == {"a/b": None, "a/c": 4}


def test_repeated_documents_give_one_set_of_requirements(spark):
    body = '{"info": {"requires_dist": ["requests>=2", "idna"]}}'
    docs = spark.createDataFrame([("a", "1", body)] * 3, "package_name string, version string, body string")
    assert sorted((r.position, r.dep_name) for r in lag.requirement_table(docs).collect()) == [(0, "requests"), (1, "idna")]


def test_chunks_keep_their_numbers_as_rows_are_added(spark, tmp_path):
    path = str(tmp_path / "chunks")
    few = spark.range(100).withColumnRenamed("id", "k")
    before = {r.k: r.chunk for r in sinks.write_chunks(few, ["k"], path, size=20).collect()}
    after = {r.k: r.chunk for r in sinks.write_chunks(spark.range(400).withColumnRenamed("id", "k"), ["k"], path, size=20, start=2).collect()}
    assert all(after[k] == c for k, c in before.items())
    assert {k for k, c in after.items() if c < 2} == {k for k, c in before.items() if c < 2}
    assert len(after) == 400 and set(Counter(after.values()).values()) == {20}


def test_chunks_hold_null_keys_and_fill_the_last_chunk_first(spark, tmp_path):
    path, schema = str(tmp_path / "chunks"), "a string, b string, v int"
    first = [("x", None, 1), ("y", "r", 2), (None, None, 3)]
    sinks.write_chunks(spark.createDataFrame(first, schema), ["a", "b"], path, size=2)
    rows = sinks.write_chunks(spark.createDataFrame([*first, ("a", "r", 4), ("b", "r", 5)], schema), ["a", "b"], path, size=2).collect()
    assert sorted(r.v for r in rows) == [1, 2, 3, 4, 5]
    assert {r.v: r.chunk for r in rows} == {3: 0, 1: 0, 2: 1, 4: 1, 5: 2}


def test_stream_goes_on_where_an_earlier_session_stopped(spark, small, tmp_path):
    spark.conf.set(STATE_SETTING, str(tmp_path / "state"))
    try:
        Study.reset()
        first = sorted(map(tuple, stream_jobs.downloads_stream_counts(spark, small).collect()))
        batches = set((tmp_path / "state").glob("*/downloads_stream/partials/batch=*"))
        Study.reset()  # what a new session starts with
        again = sorted(map(tuple, stream_jobs.downloads_stream_counts(spark, small).collect()))
        assert first == again and first
        assert set((tmp_path / "state").glob("*/downloads_stream/partials/batch=*")) == batches
    finally:
        spark.conf.unset(STATE_SETTING)
        Study.reset()


def test_history_that_arrives_late_is_processed(spark, small, tmp_path):
    spark.conf.set(STATE_SETTING, str(tmp_path / "state"))
    try:
        Study.reset()
        st = Study.of(spark, small)
        history = stages.history(st)
        last = history.agg(F.max("SnapshotAt")).first()[0]
        early = history.filter(F.col("SnapshotAt") == F.lit(last))
        assert 0 < early.count() < history.count()
        early.write.parquet(st.state("history_landing"))
        found = stream_jobs.lag_metrics_incremental(spark, small)
        landed = spark.read.parquet(st.state("history_landing"))
        assert landed.exceptAll(history).isEmpty() and history.exceptAll(landed).isEmpty()
        keys = ["package_name", "snapshot_start", "snapshot_end"]
        want = lag.release_intervals(history).select(*keys).distinct()
        assert sorted(map(tuple, found.select(*keys).collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.unset(STATE_SETTING)
        Study.reset()


def test_later_advisories_and_releases_reach_packages_without_new_history(spark, tmp_path):
    """Made-up history of two packages that both depend on ``lib``, and one that does not."""
    ship_package(spark)

    def catalog(*releases):
        found = spark.createDataFrame([(p, v, dt.datetime(2020, m, 1)) for p, v, m in releases],
                                      "package_name string, version string, released_at timestamp_ntz")
        return found.withColumn("vkey", version_key(F.col("version"))).checkpoint()
    base = [("a", "1", 1), ("a", "2", 9), ("b", "1", 2), ("b", "2", 10), ("c", "1", 1), ("c", "2", 5), ("lib", "1", 1)]
    needs = spark.createDataFrame([("a", "1", 0, "lib", ""), ("b", "1", 0, "lib", ">=1")],
                                  "package_name string, version string, position int, dep_name string, specifier string")
    fix = "package_name string, version string, advisory_id string, fixed_version string, fix_released_at timestamp_ntz"
    history = spark.createDataFrame([(p, dt.datetime(2020, m, 1)) for p, _, m in base[:6]], "package_name string, package_published_at timestamp_ntz")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    history.filter("package_name <> 'b'").coalesce(1).write.parquet(landing)
    steps = [(base, []), (base, [("lib", "1", "A", "2", dt.datetime(2020, 6, 1))]), ([*base, ("lib", "2", 6)], [("lib", "1", "A", "2", dt.datetime(2020, 6, 1))])]
    lags = []
    for turn, (releases, fixes) in enumerate(steps):
        if turn == 1:
            history.filter("package_name = 'b'").coalesce(1).write.mode("append").parquet(landing)
        known, fixes = catalog(*releases), spark.createDataFrame(fixes, fix)
        for _ in range(2):  # a run without news changes nothing
            found = incremental.lag_metrics_incremental(spark, landing, state, known, needs, fixes)
            want = incremental.metrics_for(history if turn else history.filter("package_name <> 'b'"), known, needs, fixes)
            assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.select(*found.columns).collect()))
        lags.append({r.package_name: (r.avg_ttu > 0, r.avg_ttr > 0) for r in found.collect()})
    assert lags == [{"a": (False, False), "c": (False, False)}, {"a": (False, True), "b": (False, True), "c": (False, False)},
                    {"a": (True, True), "b": (True, True), "c": (False, False)}]


def test_coverage_tells_spelling_from_absence(spark):
    rows = spark.createDataFrame([("a-b", "O/x"), ("a-b", "o/y"), ("C_d", "o/z")], "package_name string, github_repo string")
    known = spark.createDataFrame([("A.-b",), ("C_d",), ("c-D",), (None,)], "n string")
    assert cohort.source_coverage(rows, "s", known, "package_name", names.folded).collect() == [("s", 1, 2, 0)]
    repos = spark.createDataFrame([("o/x",), ("o/y",), ("o/y",)], "n string")
    assert cohort.source_coverage(rows, "s", repos, "github_repo", F.lower).collect() == [("s", 1, 1, 1)]


def test_downloads_follow_their_date(spark, small):
    whole = cohort_jobs.downloads_feature_publish(spark, small).agg(F.sum("total_downloads")).first()[0]
    late = cohort_jobs.downloads_feature_publish(spark, small, "2025-01-01").agg(F.sum("total_downloads")).first()[0]
    assert late < whole


def test_forest_layout_follows_the_setting_and_short_trees_are_reported(spark, caplog):
    rows = spark.createDataFrame([(f"p{i}", "r", float(i), float(i * i)) for i in range(64)],
                                 "package_name string, github_repo string, x double, y double")
    assert models.assemble(rows, ["x"]).rdd.getNumPartitions() == 16
    spark.conf.set(models.FOREST_PARTITIONS, "3")
    try:
        data = models.assemble(rows, ["x"])
        assert data.rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(models.FOREST_PARTITIONS)
    assert models.capped_trees(models.forest(["x"], "y", trees=4).fit(data)) == 0
    short = models.forest(["x"], "y", trees=4, depth=2).fit(data)
    assert models.importance_rows("y", ["x"], short) == [("y", "x", 1.0)]
    assert "4 of 4 trees reach the depth limit of 2" in caplog.text


def test_tables_of_a_study_are_joined_where_their_rows_are(spark, tmp_path):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    Study.of(spark, str(tmp_path))
    rows = spark.range(100)

    def plan(right):
        return rows.join(right, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan(spark.range(50))
    assert "BroadcastHashJoin" in plan(F.broadcast(spark.range(50)))


def test_a_study_sends_long_texts_to_python_in_small_batches(spark, tmp_path):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    Study.of(spark, str(tmp_path))
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))  # 30 MB in one partition

    def sizes(batches):
        yield from (batch.iloc[:1].assign(text=str(len(batch))) for batch in batches)
    found = [int(r.text) for r in texts.mapInPandas(sizes, "text string").collect()]
    assert sum(found) == 3000 and max(found) < 1000


def test_texts_of_a_study_go_through_each_python_function_once(spark, small):
    payloads, log = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("registry_payloads", "scan_log"))
    for found in (lag.release_catalog(payloads), lag.requirement_table(payloads),
                  scorecard.scan_entries(log)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
