"""Lasting changes of a repository's security score: least-squares runs with a penalty for each cut."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from depsight.operators.scorecard import normalize_repo

#: Totals closer than this count as equal.
EQUAL = 1e-9


def best_cuts(scores: np.ndarray, penalty: float) -> list[int]:
    """Starts of the runs after the first one, for the least squared error plus ``penalty`` per cut.

    Among equal totals fewer cuts win, then the earlier first differing cut.
    """
    n = len(scores)
    level = scores - scores.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (level, level ** 2))
    total, cuts, follow = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    total[n], cuts[n] = -penalty, -1
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        error = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        totals = np.maximum(error, 0.0) + penalty + total[ends]
        near = np.flatnonzero(totals < totals.min() + EQUAL)
        pick = near[np.argmin(cuts[ends[near]])]
        total[start], cuts[start], follow[start] = totals[pick], cuts[ends[pick]] + 1, ends[pick]
    found, at = [], int(follow[0])
    while at < n:
        found.append(at)
        at = int(follow[at])
    return found


def _shifts(days: Column, penalty: float) -> Column:
    @F.pandas_udf("array<struct<shifted_on: date, score_before: double, score_after: double>>")
    def find(repos: pd.Series) -> pd.Series:
        out = []
        for line in repos:
            dates, scores = [d["date"] for d in line], np.array([d["score"] for d in line], dtype=float)
            edges = [0, *best_cuts(scores, penalty), len(scores)]
            means = [float(scores[a:b].mean()) for a, b in zip(edges, edges[1:])]
            out.append([(dates[at], *pair) for at, pair in zip(edges[1:], zip(means, means[1:]))])
        return pd.Series(out)
    return find(days)


def score_shifts(runs: DataFrame, penalty: float = 3.0) -> DataFrame:
    """(repo_name, shifted_on, score_before, score_after), one row per lasting change of a repository's score.

    A repository has one score per date, the smallest, so its history is at
    most one number per day however often it is scanned.
    """
    daily = (runs.filter(F.col("repo.name").isNotNull() & F.col("date").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))
             .groupBy(normalize_repo(F.col("repo.name")).alias("repo_name"), "date").agg(F.min("score").alias("score")))
    history = daily.groupBy("repo_name").agg(F.array_sort(F.collect_list(F.struct("date", "score"))).alias("days"))
    return history.select("repo_name", F.inline(_shifts(F.col("days"), penalty)))
