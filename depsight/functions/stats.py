"""Distribution tails and quantiles for test statistics, evaluated on result rows.

These run on the driver over a handful of fitted coefficients, never over
data rows. Student-t tails integrate the density; normal tails use ``math.erfc``.
"""

from __future__ import annotations

import math

import numpy as np

NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(40)


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF by bisection on erfc (plenty for 95% bounds)."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(-mid / math.sqrt(2.0)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _integral(f, edges: list[float]) -> float:
    """Gauss-Legendre quadrature of a smooth vectorised function over neighbouring panels."""
    total = 0.0
    for low, high in zip(edges, edges[1:]):
        half = (high - low) / 2
        total += half * float(NODE_WEIGHTS @ f(low + half * (NODES + 1)))
    return total


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom.

    Up to |t| = 2 the density is integrated from 0 to |t|. Beyond that the tail
    is, with u^2 + df = (t^2 + df) exp(2y / df), an integral of exp(-y) times
    a slowly changing factor, so that tiny probabilities keep their precision.
    """
    if df <= 0 or t != t:
        return float("nan")
    half = df / 2
    if half < 1000:
        gammas = math.lgamma(half + 0.5) - math.lgamma(half)
    else:  # two nearly equal large numbers: their difference as a series
        gammas = math.log(half) / 2 - 1 / (8 * half) + 1 / (192 * half ** 3)
    t, log_top = abs(t), gammas - math.log(df * math.pi) / 2
    if t <= 2:
        inside = _integral(lambda u: np.exp(log_top - (df + 1) / 2 * np.log1p(u * u / df)), [0.0, t])
        return 1.0 - 2.0 * inside
    if math.isinf(t):
        return 0.0
    spread = t * t / df
    tail = _integral(lambda y: np.exp(-y) / np.sqrt(spread - np.expm1(-2 * y / df)), [0.0, 1.0, 4.0, 12.0, 40.0])
    return 2.0 * math.exp(log_top + (1 - df) / 2 * math.log1p(spread)) * tail / math.sqrt(df)


def student_t_quantile(p: float, df: float) -> float:
    """Upper quantile: t with P(T <= t) = p, by bisection on the two-sided tail."""
    target = 2.0 * (1.0 - p)
    lo, hi = 0.0, 1e6
    for _ in range(300):
        mid = (lo + hi) / 2
        if student_t_two_sided(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def lognormal_upper_tail(x: float, mu: float, sigma: float) -> float:
    """P(X > x) for log(X) ~ Normal(mu, sigma^2)."""
    if x <= 0:
        return 1.0
    z = (math.log(x) - mu) / sigma
    return 0.5 * math.erfc(z / math.sqrt(2.0))
