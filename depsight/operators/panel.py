"""Panel study of security practices: effects within a repository over time.

A constant per repository and one per scan date are taken out of the least
squares exactly. Sums per repository and date are all that Spark hands over;
the date constants are then the solution of one small system, since scans fall
on few dates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Practices of the study and the scorecard check behind each.
PRACTICES = {
    "binary_artifacts": "Binary-Artifacts", "branch_protection": "Branch-Protection", "ci_tests": "CI-Tests",
    "code_review": "Code-Review", "contributors": "Contributors", "dependency_update_tool": "Dependency-Update-Tool",
    "license": "License", "maintained": "Maintained", "pinned_dependencies": "Pinned-Dependencies",
    "static_analysis_tools": "SAST", "security_policy": "Security-Policy",
}
#: Score from which a practice counts as followed.
FOLLOWED = 5
CHANGES = "practice string, effect double, std_error double, switching_repos long, observations long"


def _last(name: str) -> Column:
    """The last check of that name in a scan."""
    return F.try_element_at(F.filter("checks", lambda c: c["name"] == name), F.lit(-1))


def practice_observations(runs: DataFrame) -> DataFrame:
    """(repo, date, y, one flag per practice) of every scan that scores all practices and vulnerabilities.

    ``y`` is the number at the start of the vulnerability check's reason, else
    0. Of a repeated check the last one counts. Repeated scans stay.
    """
    found = runs.select(F.lower("repo.name").alias("repo"), "date", _last("Vulnerabilities").alias("v"),
                        *(_last(check)["score"].alias(name) for name, check in PRACTICES.items()))
    digits = F.regexp_extract(F.coalesce("v.reason", F.lit("")), "^([0-9]+)", 1)
    kept = found.filter(F.col("v").isNotNull()).dropna(subset=["repo", "date", *PRACTICES])
    return kept.select("repo", "date", F.when(digits != "", digits.cast("double")).otherwise(0.0).alias("y"),
                       *((F.col(name) >= FOLLOWED).cast("double").alias(name) for name in PRACTICES))


def _date_constants(cells: DataFrame, repos: DataFrame, columns: list[str]) -> tuple[list, np.ndarray]:
    """(dates, constants): what each date adds to every column, repositories taken out."""
    share = cells.join(repos.select("repo", F.col("n").alias("all"), *(F.col(c).alias(f"all_{c}") for c in columns)), "repo")
    by_date = share.groupBy("date").agg(F.sum("n").alias("n"), *(
        F.sum(F.col(c) - F.col("n") * F.col(f"all_{c}") / F.col("all")).alias(c) for c in columns)).orderBy("date").collect()
    dates = [r["date"] for r in by_date]
    place = {d: i for i, d in enumerate(dates)}
    # dates are few, and a pair of them is one row whatever the number of repositories
    other = cells.select("repo", F.col("date").alias("other"), F.col("n").alias("m"))
    pairs = share.select("repo", "date", "n", "all").join(other, "repo").groupBy("date", "other").agg(
        F.sum(F.col("n") * F.col("m") / F.col("all")).alias("w")).collect()
    system = np.diag([float(r["n"]) for r in by_date])
    for r in pairs:
        system[place[r["date"]], place[r["other"]]] -= r["w"]
    right = np.array([[r[c] for c in columns] for r in by_date])
    return dates, np.linalg.pinv(system, rcond=1e-10, hermitian=True) @ right


def _solve(moments: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(effects, pseudo-inverse, determined) from second moments of flags and outcome (last)."""
    unit = np.sqrt(np.maximum(scale, 1e-300))
    inner = moments[:-1, :-1] / np.outer(unit, unit)
    values, vectors = np.linalg.eigh(inner)
    known = values > 1e-9
    inverse = (vectors[:, known] / values[known]) @ vectors[:, known].T / np.outer(unit, unit)
    determined = ~(np.abs(vectors[:, ~known]) > 1e-6).any(axis=1)
    return inverse @ moments[:-1, -1], inverse, determined


def practice_change_effects(spark: SparkSession, observations: DataFrame) -> DataFrame:
    """(practice, effect, std_error, switching_repos, observations), one row per practice.

    ``effect`` is the practice's coefficient in a least-squares fit of ``y`` on
    all flags with a constant per repository and per date, and ``std_error``
    its error clustered by repository. Both are null where the data do not
    determine them: where no repository switches, or practices switch together.
    """
    names = list(PRACTICES)
    columns = [*names, "y"]
    cells = observations.groupBy("repo", "date").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in columns)).checkpoint()
    repos = cells.groupBy("repo").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in columns)).checkpoint()
    facts = repos.agg(F.sum("n"), *(F.count_if((F.col(c) > 0) & (F.col(c) < F.col("n"))) for c in names),
                      *(F.sum(c) for c in names)).first()
    if not facts[0]:
        return spark.createDataFrame([(name, None, None, 0, 0) for name in names], CHANGES)
    dates, constants = _date_constants(cells, repos, columns)
    effect = spark.createDataFrame([(d, line.tolist()) for d, line in zip(dates, constants)], "date date, at array<double>")
    rows = observations.join(F.broadcast(effect), "date").select(
        "repo", *((F.col(c) - F.col("at")[i]).alias(c) for i, c in enumerate(columns)))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    per_repo = rows.groupBy("repo").agg(F.array(*(
        F.covar_pop(columns[i], columns[j]) * F.count(F.lit(1)) for i, j in pairs)).alias("m")).checkpoint()
    total = per_repo.agg(*(F.sum(F.col("m")[k]) for k in range(len(pairs)))).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, total):
        moments[i, j] = moments[j, i] = value
    beta, inverse, determined = _solve(moments, np.array(facts[1 + len(names):], dtype=float))

    place = {pair: k for k, pair in enumerate(pairs)}
    slopes = [sum((F.col("m")[place[min(i, j), max(i, j)]] * float(-b) for j, b in enumerate(beta)),
                  F.col("m")[place[i, len(names)]]).alias(name) for i, name in enumerate(names)]
    crossed = per_repo.select(*slopes).agg(*(F.sum(F.col(names[i]) * F.col(names[j])) for i in range(len(names))
                                             for j in range(len(names)))).first()
    spread = inverse @ np.array(crossed, dtype=float).reshape(len(names), -1) @ inverse
    return spark.createDataFrame([
        (name, float(beta[i]) if determined[i] else None, float(np.sqrt(max(spread[i, i], 0.0))) if determined[i] else None,
         facts[1 + i], facts[0]) for i, name in enumerate(names)], CHANGES)
