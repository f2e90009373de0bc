"""Forests grown where their rows are."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from depsight.functions import forest
from depsight.operators import models


def _rows(spark, n=600):
    rng = random.Random(3)
    rows = [(f"p{i}", "r", rng.random(), float(rng.randrange(3)), i % 3 > 0) for i in range(n)]
    df = spark.createDataFrame(rows, "package_name string, github_repo string, x double, z double, train boolean")
    return models.assemble(df.withColumn("y", F.when(F.col("x") > 0.5, 10.0).otherwise(0.0) + F.col("z")), ["x", "z"])


def test_forest_is_the_same_whether_its_upper_part_is_split_by_all_tasks_or_by_one(spark, monkeypatch):
    data = _rows(spark).withColumns({"model": F.lit(0), "scored": F.lit(True)})
    settings = forest.Forest(["x", "z"], "y", trees=5)
    whole = settings.fit_each(data)[0]
    monkeypatch.setattr(forest, "LOCAL_ROWS", 40)
    parts = settings.fit_each(data)[0]
    assert parts.importances == pytest.approx(whole.importances) and parts.depths == whole.depths
    assert whole.importances[0] > 0.9 and whole.importances.sum() == pytest.approx(1)
    for side in (True, False):
        assert parts.scores[side] == pytest.approx(whole.scores[side]) and whole.scores[side][0] > 0.95


def test_tree_parts_rows_until_their_labels_agree():
    x, y = np.array([[0, 3], [1, 3], [1, 4], [2, 4]], "u2"), np.array([1.0, 2.0, 5.0, 5.0])
    owner = forest.owners([np.zeros(2), np.zeros(1)])
    tree, gains = forest.grow(x, y, np.ones(4), owner, 30)
    assert tree.value[tree.ends(x, owner)].tolist() == y.tolist() and tree.depth.max() == 2
    # 12.75 in all: 12.25 between the two labels of 5 and the rest, 0.5 between 1 and 2
    assert gains.tolist() == pytest.approx([0.5, 12.25])


def test_every_fold_is_scored_by_a_forest_that_did_not_see_it(spark):
    folds = models.shuffled_folds(_rows(spark).drop("train"))
    scores = models.fold_scores(folds, ["x", "z"], "y", "fold", "r2", trees=3)
    assert len(scores) == 5 and min(scores) > 0.9
    assert models.fold_scores(folds.filter("fold < 4"), ["x", "z"], "y", "fold", "mae", trees=3)[3] < 1
    assert len(models.fold_scores(folds.filter("fold < 4"), ["x", "z"], "y", "fold", "mae", trees=3)) == 4
