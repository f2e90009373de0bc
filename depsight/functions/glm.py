"""Regression fits whose every iteration is one Spark aggregate.

Rows never leave the executors: each Newton or IRLS step sums the weighted
cross products X'WX and X'Wz (p(p+1)/2 + p numbers) in a single aggregate,
and the driver solves the p x p system. Terms that depend only on an integer
count (log-gamma sums of the count models) come from the histogram of the
count, ``groupBy(y).count()``, whose size is the number of distinct counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


@dataclass
class Fit:
    """Coefficients with their covariance and fit statistics."""
    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray | None
    n: int
    loglik: float | None = None
    extra: dict = field(default_factory=dict)


def _eta(beta: np.ndarray, xcols: list[str]) -> Column:
    expr = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], xcols):
        expr = expr + F.lit(float(b)) * F.col(c)
    return expr


def _cross_sums(df: DataFrame, xcols: list[str], w: Column, r: Column,
                extra: dict[str, Column] | None = None,
                vectors: dict[str, Column] | None = None) -> tuple[np.ndarray, np.ndarray, dict]:
    """X'WX and X'Wr (X with a leading constant) plus named extra sums, in one aggregate.

    The weight, the response and every per-row term are computed once per row
    in a projection ahead of the aggregate, so the aggregate itself only
    multiplies and adds plain columns. ``vectors`` gives further responses v
    whose X'v is returned under their names.
    """
    extra, vectors = extra or {}, vectors or {}
    pre = df.select(*[F.col(c) for c in xcols], w.alias("_w"), r.alias("_r"),
                    *[e.alias(f"_e_{k}") for k, e in extra.items()],
                    *[v.alias(f"_v_{k}") for k, v in vectors.items()])
    # the sums go to Spark as one list of SQL expressions: one call instead of
    # building each product column by column from Python
    cols = ["1.0"] + [f"`{c}`" for c in xcols]
    p = len(cols)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(f"sum(_w * {cols[i]} * {cols[j]}) AS a{i}_{j}")
        aggs.append(f"sum(_w * {cols[i]} * _r) AS b{i}")
        for k in vectors:
            aggs.append(f"sum({cols[i]} * _v_{k}) AS v{i}_{k}")
    for k in extra:
        aggs.append(f"sum(_e_{k}) AS x_{k}")
    row = pre.selectExpr(*aggs).collect()[0]
    a = np.zeros((p, p))
    b = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            a[i, j] = a[j, i] = row[f"a{i}_{j}"] or 0.0
        b[i] = row[f"b{i}"] or 0.0
    ex = {k: row[f"x_{k}"] for k in extra}
    for k in vectors:
        ex[k] = np.array([row[f"v{i}_{k}"] or 0.0 for i in range(p)])
    return a, b, ex


def _units(a: np.ndarray) -> np.ndarray:
    """Scale of each column: dividing by it makes the diagonal 1, so downloads and years weigh alike."""
    size = np.sqrt(np.abs(np.diag(a)))
    return np.where(size > 0, size, 1.0)


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    unit = _units(a)
    scaled = a / np.outer(unit, unit)
    try:
        return np.linalg.solve(scaled, b / unit) / unit
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(scaled, b / unit, rcond=None)[0] / unit


def _inverse(a: np.ndarray) -> np.ndarray | None:
    unit = _units(a)
    scaled = a / np.outer(unit, unit)
    try:
        if np.linalg.matrix_rank(scaled) < a.shape[0]:
            return None
        return np.linalg.inv(scaled) / np.outer(unit, unit)
    except np.linalg.LinAlgError:
        return None


def prepare(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Rows with a non-null target and features, all cast to double."""
    cols = [F.col(target).cast("double").alias("_y")] + [F.col(c).cast("double").alias(c)
                                                         for c in features]
    out = df.select(*cols)
    cond = F.col("_y").isNotNull() & ~F.isnan("_y")
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return out.filter(cond)


def fit_ols(df: DataFrame, target: str, features: list[str]) -> Fit:
    """Least squares with an intercept; residual variance RSS / (n - p)."""
    rows = prepare(df, target, features)
    y = F.col("_y")
    a, b, ex = _cross_sums(rows, features, F.lit(1.0), y, {"n": F.lit(1.0)})
    n = int(ex["n"] or 0)
    terms = ["const", *features]
    if n == 0:
        return Fit(terms, np.full(len(terms), np.nan), None, 0)
    beta = _solve(a, b)
    resid = y - _eta(beta, features)
    rss = rows.agg(F.sum(resid * resid).alias("rss")).collect()[0]["rss"] or 0.0
    p = len(terms)
    inv = _inverse(a)
    sigma2 = rss / (n - p) if n > p else float("nan")
    cov = inv * sigma2 if inv is not None else None
    loglik = -0.5 * n * (math.log(2 * math.pi * rss / n) + 1) if rss > 0 else float("inf")
    return Fit(terms, beta, cov, n, loglik, {"rss": rss, "df_resid": n - p})


def _count_histogram(rows: DataFrame) -> list[tuple[int, int]]:
    """(count value, rows) pairs of an integer response."""
    return [(int(r["_y"]), int(r["c"])) for r in
            rows.groupBy("_y").agg(F.count(F.lit(1)).alias("c")).collect()]


def fit_poisson(df: DataFrame, target: str, features: list[str], max_iter: int = 100,
                tol: float = 1e-10) -> Fit:
    """Poisson regression with log link by IRLS; covariance = inverse Fisher information."""
    rows = prepare(df, target, features).cache()
    terms = ["const", *features]
    try:
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("m")).collect()[0]
        n = int(stats["n"])
        if n == 0:
            return Fit(terms, np.full(len(terms), np.nan), None, 0)
        beta = np.zeros(len(terms))
        beta[0] = math.log(max(stats["m"], 1e-10))
        y = F.col("_y")
        for _ in range(max_iter):
            eta = _eta(beta, features)
            mu = F.exp(eta)
            a, b, _ = _cross_sums(rows, features, mu, eta + (y - mu) / mu)
            new = _solve(a, b)
            done = np.max(np.abs(new - beta)) < tol * (1 + np.max(np.abs(beta)))
            beta = new
            if done:
                break
        eta = _eta(beta, features)
        mu = F.exp(eta)
        a, _, ex = _cross_sums(rows, features, mu, F.lit(0.0), {
            "ll": y * eta - mu, "pearson": (y - mu) * (y - mu) / mu})
        log_fact = sum(c * math.lgamma(v + 1) for v, c in _count_histogram(rows))
        loglik = ex["ll"] - log_fact
        return Fit(terms, beta, _inverse(a), n, loglik, {"pearson_chi2": ex["pearson"]})
    finally:
        rows.unpersist()


def fitted_means(df: DataFrame, fit: Fit, features: list[str]) -> Column:
    return F.exp(_eta(fit.beta, features))


def fit_gamma(df: DataFrame, target: str, features: list[str], max_iter: int = 100,
              tol: float = 1e-10) -> Fit:
    """Gamma regression with log link on rows with a positive target.

    Coefficients do not depend on the dispersion; the dispersion is the
    Pearson chi-square over n - p and scales the inverse Fisher information.
    """
    rows = prepare(df, target, features).filter(F.col("_y") > 0).cache()
    terms = ["const", *features]
    try:
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("m")).collect()[0]
        n = int(stats["n"])
        p = len(terms)
        if n == 0:
            return Fit(terms, np.full(p, np.nan), None, 0)
        beta = np.zeros(p)
        beta[0] = math.log(stats["m"])
        y = F.col("_y")
        # With more rows than terms: Newton steps on the quasi-likelihood
        # -(y/mu + eta), strictly concave in beta when every y > 0 (observed
        # weights y/mu, working response eta + (y - mu)/y); a step that lowers
        # the objective is halved. Otherwise the optimum is not unique and the
        # usual Fisher-scoring path (unit weights) picks the reported one.
        newton = n > p
        prev_beta, prev_obj = None, -math.inf
        for _ in range(max_iter):
            eta = _eta(beta, features)
            mu = F.exp(eta)
            if newton:
                w, z = y / mu, eta + (y - mu) / y
            else:
                w, z = F.lit(1.0), eta + (y - mu) / mu
            a, b, ex = _cross_sums(rows, features, w, z, {"obj": -(y / mu + eta)})
            obj = ex["obj"]
            if prev_beta is not None and obj < prev_obj - 1e-12 * abs(prev_obj):
                beta = (beta + prev_beta) / 2
                continue
            new = _solve(a, b)
            done = np.max(np.abs(new - beta)) < tol * (1 + np.max(np.abs(beta)))
            prev_beta, prev_obj = beta, obj
            beta = new
            if done:
                break
        eta = _eta(beta, features)
        mu = F.exp(eta)
        a, _, ex = _cross_sums(rows, features, F.lit(1.0), F.lit(0.0), {
            "pearson": ((y - mu) / mu) * ((y - mu) / mu), "ylogmu": y / mu + eta, "logy": F.log(y)})
        phi = ex["pearson"] / (n - p) if n > p else float("nan")
        inv = _inverse(a)
        cov = inv * phi if inv is not None and phi == phi else None
        loglik = None
        if phi == phi and phi > 0:
            k = 1.0 / phi
            # sum of -lgamma(k) - k*log(mu/k) + (k-1)*log(y) - k*y/mu
            loglik = (n * (-math.lgamma(k) + k * math.log(k)) - k * ex["ylogmu"]
                      + (k - 1) * ex["logy"])
        return Fit(terms, beta, cov, n, loglik, {"phi": phi})
    finally:
        rows.unpersist()


def _nb_count_terms(hist: list[tuple[int, int]], alpha: float) -> tuple[float, float, float]:
    """Sums over rows of the count-only parts: log-gamma ratio, and its alpha derivatives."""
    r = 1.0 / alpha
    ll = g = h = 0.0
    for y, c in hist:
        s0 = s1 = s2 = 0.0
        for k in range(y):
            s0 += math.log(r + k)
            s1 += 1.0 / (r + k)
            s2 += 1.0 / (r + k) ** 2
        ll += c * (s0 - math.lgamma(y + 1))
        g += c * (-s1 / alpha ** 2)
        h += c * (2 * s1 / alpha ** 3 - s2 / alpha ** 4)
    return ll, g, h


def _nb_pieces(rows: DataFrame, features: list[str], beta: np.ndarray, alpha: float,
               hist: list[tuple[int, int]]):
    y = F.col("_y")
    eta = _eta(beta, features)
    mu = F.exp(eta)
    one = F.lit(1.0) + F.lit(alpha) * mu
    w = mu * (F.lit(1.0) + F.lit(alpha) * y) / (one * one)
    a, _, ex = _cross_sums(rows, features, w, F.lit(0.0), {
        "ll": y * (F.log(F.lit(alpha) * mu)) - (y + F.lit(1.0 / alpha)) * F.log(one),
        "ga": y / F.lit(alpha) + F.log(one) / F.lit(alpha ** 2) - (y + F.lit(1.0 / alpha)) * mu / one,
        "haa": (-y / F.lit(alpha ** 2) - F.lit(2.0 / alpha ** 3) * F.log(one)
                + F.lit(2.0 / alpha ** 2) * mu / one + (y + F.lit(1.0 / alpha)) * mu * mu / (one * one)),
    }, {"gb": (y - mu) / one, "hba": -(y - mu) * mu / (one * one)})
    gb, hba = ex["gb"], ex["hba"]
    cll, cg, ch = _nb_count_terms(hist, alpha)
    p = len(beta)
    grad = np.append(gb, ex["ga"] + cg)
    hess = np.zeros((p + 1, p + 1))
    hess[:p, :p] = -a
    hess[:p, p] = hess[p, :p] = hba
    hess[p, p] = ex["haa"] + ch
    return ex["ll"] + cll, grad, hess


def fit_negative_binomial(df: DataFrame, target: str, features: list[str], alpha0: float = 0.5,
                          max_iter: int = 200, tol: float = 1e-9) -> Fit:
    """NB2 regression (variance mu + alpha*mu^2) with alpha estimated jointly by Newton steps.

    Starts from the Poisson fit and ``alpha0``; each step is halved until the
    likelihood improves and alpha stays positive. If alpha runs to zero the
    Poisson fit is the optimum and is reported with alpha 0.
    """
    pois = fit_poisson(df, target, features)
    rows = prepare(df, target, features).cache()
    try:
        if pois.n == 0:
            return Fit(pois.terms + ["alpha"], np.full(len(pois.terms) + 1, np.nan), None, 0)
        hist = _count_histogram(rows)
        theta = np.append(pois.beta, alpha0)
        ll, grad, hess = _nb_pieces(rows, features, theta[:-1], theta[-1], hist)
        converged = False
        for _ in range(max_iter):
            try:
                step = -np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(-hess, grad, rcond=None)[0]
            if not np.all(np.isfinite(step)) or np.dot(step, grad) <= 0:
                step = grad * 1e-3 / max(1.0, np.max(np.abs(grad)))
            t = 1.0
            while t > 1e-12:
                cand = theta + t * step
                if cand[-1] > 1e-10:
                    cll, cgrad, chess = _nb_pieces(rows, features, cand[:-1], cand[-1], hist)
                    if cll >= ll - 1e-12:
                        break
                t /= 2
            else:
                break
            moved = np.max(np.abs(cand - theta))
            theta, ll, grad, hess = cand, cll, cgrad, chess
            if moved < tol * (1 + np.max(np.abs(theta))) or np.max(np.abs(grad)) < 1e-8:
                converged = True
                break
        if theta[-1] < 1e-6:
            cov = None if pois.cov is None else np.pad(pois.cov, ((0, 1), (0, 1)))
            return Fit(pois.terms + ["alpha"], np.append(pois.beta, 0.0), cov, pois.n, pois.loglik,
                       {"converged": True, "boundary": True})
        cov = _inverse(-hess)
        return Fit(pois.terms + ["alpha"], theta, cov, pois.n, ll,
                   {"converged": converged, "boundary": False})
    finally:
        rows.unpersist()


def fit_logistic_grouped(df: DataFrame, group: str, label: str, features: list[str],
                         c: float = 1.0, max_iter: int = 100, tol: float = 1e-10) -> dict[str, np.ndarray]:
    """L2-penalised logistic fits, one per group, all groups in each aggregate.

    Minimises 0.5*||w||^2 + C * sum of log-losses with an unpenalised intercept
    (the optimum is unique). Per iteration the current coefficients travel as
    a small broadcast table with one row per group.
    """
    spark = df.sparkSession
    rows = df.select(F.col(group).alias("_g"), F.col(label).cast("double").alias("_y"),
                     *[F.col(f).cast("double").alias(f) for f in features]).cache()
    try:
        groups = [r["_g"] for r in rows.select("_g").distinct().collect()]
        p = len(features) + 1
        betas = {g: np.zeros(p) for g in groups}
        cols = [F.lit(1.0)] + [F.col(f) for f in features]
        for _ in range(max_iter):
            coef = spark.createDataFrame([(g, *[float(v) for v in betas[g]]) for g in groups],
                                         ["_g"] + [f"_b{i}" for i in range(p)])
            joined = rows.join(F.broadcast(coef), "_g")
            eta = F.lit(0.0)
            for i in range(p):
                eta = eta + F.col(f"_b{i}") * cols[i]
            prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
            w = prob * (F.lit(1.0) - prob)
            aggs = []
            for i in range(p):
                for j in range(i, p):
                    aggs.append(F.sum(w * cols[i] * cols[j]).alias(f"h{i}_{j}"))
                aggs.append(F.sum((prob - F.col("_y")) * cols[i]).alias(f"g{i}"))
            sums = {r["_g"]: r for r in joined.groupBy("_g").agg(*aggs).collect()}
            moved = 0.0
            for g in groups:
                r = sums[g]
                hmat = np.zeros((p, p))
                grad = np.zeros(p)
                for i in range(p):
                    for j in range(i, p):
                        hmat[i, j] = hmat[j, i] = c * (r[f"h{i}_{j}"] or 0.0)
                    grad[i] = c * (r[f"g{i}"] or 0.0)
                penalty = np.eye(p)
                penalty[0, 0] = 0.0
                grad = grad + penalty @ betas[g]
                hmat = hmat + penalty
                step = _solve(hmat, grad)
                betas[g] = betas[g] - step
                moved = max(moved, float(np.max(np.abs(step))))
            if moved < tol:
                break
        return betas
    finally:
        rows.unpersist()


def logistic_probability(betas: dict[str, np.ndarray], group: str, features: list[str],
                         spark) -> tuple[DataFrame, Column]:
    """(coefficient table, probability column) to join onto rows by ``group``."""
    p = len(features) + 1
    coef = spark.createDataFrame([(g, *[float(v) for v in b]) for g, b in betas.items()],
                                 [group] + [f"_b{i}" for i in range(p)])
    eta = F.col("_b0")
    for i, f in enumerate(features, start=1):
        eta = eta + F.col(f"_b{i}") * F.col(f).cast("double")
    return coef, F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
