"""Survival models fitted by Newton steps over distributed sums.

Cox: lifetimes are whole days clipped at 60 years, so a step needs sums for at
most ~22k durations whatever the fleet size. Tied deaths follow Efron; the sum
over a duration's tied deaths has a closed form, so their number doesn't matter.
Weibull AFT: each step is one sum of the gradient and Hessian of the
log-likelihood over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.batches import matrix, row_sums
from faultline.operators.evaluation import concordance
from faultline.session import materialize
from faultline.operators.selection import standardize

L2_STRENGTH = 0.1


@dataclass
class CoxFit:
    covariates: list
    coef: np.ndarray
    se: np.ndarray
    loglik: float
    iterations: int

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = []
        for c, b, s in zip(self.covariates, self.coef, self.se):
            z = abs(b / s) if s > 0 else float("inf")
            rows.append((c, float(b), float(math.exp(b)), float(s), float(math.erfc(z / math.sqrt(2)))))
        return spark.createDataFrame(rows, "covariate string, coef double, hazard_ratio double, "
                                           "se double, p_value double")


def _linear(cols: Sequence[str], beta: np.ndarray):
    expr = F.lit(0.0)
    for c, b in zip(cols, beta):
        expr = expr + F.col(c) * F.lit(float(b))
    return expr


def _duration_sums(data: DataFrame, cols: Sequence[str], beta: np.ndarray, duration: str, event: str) -> np.ndarray:
    """By falling duration: its days, then over its rows the sums of w, wx, and over its deaths 1, w, x, wx."""
    p = len(cols)
    names = [f"s{i}" for i in range(3 * p + 3)]

    def add(batches):
        for batch in batches:
            x = matrix(batch, cols)
            days, at = np.unique(matrix(batch, [duration])[:, 0], return_inverse=True)
            w = np.exp(x @ beta)[:, None]
            died = matrix(batch, [event]) == 1
            terms = np.hstack([w, w * x, died, died * w, died * x, died * w * x])
            sums = np.zeros((len(days), terms.shape[1]))
            np.add.at(sums, at, terms)
            yield pa.RecordBatch.from_arrays([pa.array(days), *[pa.array(c) for c in sums.T]], ["t", *names])

    parts = data.mapInArrow(add, ", ".join(f"{c} double" for c in ["t", *names]))
    rows = parts.groupBy("t").agg(*[F.sum(c).alias(c) for c in names]).toPandas().to_numpy(float)
    return rows[np.argsort(-rows[:, 0])]


def _tied_sums(ratio: np.ndarray, deaths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums over k = 0 .. deaths - 1 of log(ratio - k), 1 / (ratio - k) and 1 / (ratio - k)^2.

    They are differences of the log-gamma function and its derivatives at
    ``a`` and ``b``: the first twelve terms from ``b`` on are added one by one, the
    rest follows from the functions' expansions for large arguments.
    """
    a, b = ratio + 1, ratio - deaths + 1
    logs = inverse = squares = np.zeros(len(a))
    for k in range(12):
        left = k < deaths
        z = b + k
        logs = logs + np.where(left, np.log(z), 0)
        inverse = inverse + np.where(left, 1 / z, 0)
        squares = squares + np.where(left, 1 / z**2, 0)
    b = np.minimum(b + 12, a)
    gap = a - b
    log_ratio = np.log1p(gap / b)
    logs = logs + (b - 0.5) * log_ratio + gap * (np.log(a) - 1) + (1 / a - 1 / b) / 12 - (1 / a**3 - 1 / b**3) / 360
    inverse = inverse + log_ratio + gap / (2 * a * b) - (1 / a**2 - 1 / b**2) / 12 + (1 / a**4 - 1 / b**4) / 120
    squares = squares + gap / (a * b) - (1 / a**2 - 1 / b**2) / 2 - (1 / a**3 - 1 / b**3) / 6 + (1 / a**5 - 1 / b**5) / 30
    return logs, inverse, squares


def _efron(data: DataFrame, cols: Sequence[str], beta: np.ndarray, duration: str, event: str, n: int, l2: float):
    """Penalised Efron log-likelihood, gradient and Hessian.

    At a duration with risk sums r0, r1 and sums d0, d1 of its tied deaths, the
    k-th death sees r - k/d of those; that is linear in 1 / (r0 - k/d d0).
    """
    p = len(cols)
    rows = _duration_sums(data, cols, beta, duration, event)
    days, (s0, s1, dead, d0, e1, d1) = rows[:, 0], np.split(rows[:, 1:], np.cumsum([1, p, 1, 1, p]), axis=1)
    r0, r1 = s0.cumsum()[:, None], s1.cumsum(axis=0)
    held = dead[:, 0] > 0
    days, r0, r1, dead, d0, e1, d1 = (v[held] for v in (days, r0, r1, dead, d0, e1, d1))
    scale = (dead / d0)[:, 0]
    logs, one, two = _tied_sums(np.maximum(r0[:, 0] * scale, dead[:, 0]), dead[:, 0])
    one, two = one * scale, two * scale**2
    mean = d1 / d0
    rest = r1 - r0 * mean
    ll = float((e1 @ beta).sum() - (logs - dead[:, 0] * np.log(scale)).sum())
    gradient = (e1 - rest * one[:, None] - dead * mean).sum(axis=0)
    hessian = np.einsum("ti,tj,t->ij", rest, rest, two) + np.einsum("ti,tj,t->ij", mean, mean, dead[:, 0])
    mixed = np.einsum("ti,tj,t->ij", rest, mean, one)
    hessian += mixed + mixed.T
    # Second moments of the risk sets: each row counts at all earlier deaths, so one more pass sums them.
    order = np.argsort(days)
    at, earlier = days[order], np.r_[0, one[order].cumsum()]
    tied = (dead[:, 0] / d0[:, 0] - r0[:, 0] / d0[:, 0] * one)[order]

    def moments(m: np.ndarray) -> np.ndarray:
        x, t, died = m[:, :p], m[:, p], m[:, p + 1] == 1
        weight = earlier[np.searchsorted(at, t, "right")]
        weight[died] += tied[np.searchsorted(at, t[died])]
        return ((x * (np.exp(x @ beta) * weight)[:, None]).T @ x).ravel()

    if len(at):
        hessian -= row_sums(data, [*cols, duration, event], moments).reshape(p, p)
    return ll - n * l2 * 0.5 * float(beta @ beta), gradient - n * l2 * beta, hessian - n * l2 * np.eye(p)


def fit_cox(df: DataFrame, cols: Sequence[str], duration: str = "duration_days",
            event: str = "event", l2: float = L2_STRENGTH, max_iter: int = 50,
            tol: float = 1e-9) -> CoxFit:
    """Maximise the Efron partial likelihood minus n × l2 × ½‖β‖² (Newton with step halving)."""
    cols = list(cols)
    p = len(cols)
    data = materialize(df.select(*cols, duration, event))
    n = data.count()
    beta = np.zeros(p)
    if not p:
        return CoxFit(cols, beta, beta, 0.0, 0)

    def at(b: np.ndarray):
        return _efron(data, cols, b, duration, event, n, l2)

    ll, grad, hess = at(beta)
    it = 0
    for it in range(1, max_iter + 1):
        step = np.linalg.solve(-hess, grad)
        scale = 1.0
        for _ in range(12):
            c_ll, c_grad, c_hess = at(beta + scale * step)
            if c_ll >= ll - 1e-10 * max(1.0, abs(ll)):
                break
            scale /= 2
        beta, ll, grad, hess = beta + scale * step, c_ll, c_grad, c_hess
        if np.max(np.abs(scale * step)) < tol:
            break
    return CoxFit(cols, beta, np.sqrt(np.diag(np.linalg.inv(-hess))), ll, it)


def cox_model(df: DataFrame, covariates: Sequence[str], spark: SparkSession,
              duration: str = "duration_days", event: str = "event"):
    """Standardise (population sd; constant covariates dropped), fit, and report C-index."""
    std_df, stats = standardize(df, covariates)
    kept = [c for c in covariates if stats[c][1] > 0]
    fit = fit_cox(std_df, kept, duration, event)
    scored = std_df.withColumn("_risk", _linear(kept, fit.coef))
    c_index = concordance(scored, "_risk", duration, event).first()
    return fit, stats, c_index


@dataclass
class WeibullFit:
    covariates: list
    intercept: float
    coef: np.ndarray
    sigma: float
    loglik: float

    @property
    def shape(self) -> float:
        return 1.0 / self.sigma


def _weibull_terms(theta: np.ndarray):
    """Log-likelihood, gradient and Hessian of a matrix of covariates, durations and events."""
    p = len(theta) - 2
    sigma = math.exp(theta[-1])

    def terms(m: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(m)), m[:, :p]])
        died = m[:, p + 1]
        # A step that is too long overflows; its likelihood is then refused.
        with np.errstate(all="ignore"):
            z = (np.log(m[:, p]) - x @ theta[:-1]) / sigma
            ez = np.exp(z)
            hessian = np.zeros((p + 2, p + 2))
            hessian[:-1, :-1] = -(x * ez[:, None]).T @ x / sigma**2
            hessian[:-1, -1] = hessian[-1, :-1] = -x.T @ (ez * (z + 1) - died) / sigma
            hessian[-1, -1] = (-z * (ez - died) - z * z * ez).sum()
            gradient = [*(x.T @ (ez - died) / sigma), (z * (ez - died) - died).sum()]
            return np.r_[(died * (z - theta[-1]) - ez).sum(), gradient, hessian.ravel()]

    return terms


def fit_weibull(df: DataFrame, cols: Sequence[str], duration: str = "duration_days",
                event: str = "event", l2: float = L2_STRENGTH, max_iter: int = 100,
                tol: float = 1e-9) -> WeibullFit:
    """Weibull AFT: ln T = b0 + xβ + σW, W minimum extreme value; L2 on β only."""
    cols = list(cols)
    p = len(cols)
    data = materialize(df.select(*cols, F.when(F.col(duration) <= 0, F.lit(0.1)).otherwise(
        F.col(duration).cast("double")).alias(duration), event))
    first = data.agg(F.count(F.lit(1)).alias("n"), F.avg(F.log(duration)).alias("m")).first()
    n = first["n"]
    theta = np.zeros(p + 2)
    theta[0] = first["m"] or 0.0
    k = p + 2
    pen = np.zeros(k)
    pen[1:p + 1] = n * l2

    def evaluate(th):
        sums = row_sums(data, [*cols, duration, event], _weibull_terms(th))
        ll, g, h = sums[0], sums[1:k + 1], sums[k + 1:].reshape(k, k)
        beta = th[1:p + 1]
        ll = ll - n * l2 * 0.5 * float(beta @ beta)
        g = g - pen * th
        h = h - np.diag(pen)
        return ll, g, h

    ll, g, h = evaluate(theta)
    damping = 0.0
    for _ in range(max_iter):
        accepted = False
        for _ in range(25):
            # Levenberg–Marquardt: blend Newton and gradient steps until the objective rises.
            try:
                step = np.linalg.solve(-h + damping * np.eye(k), g)
            except np.linalg.LinAlgError:
                damping = max(damping * 10, 1e-3)
                continue
            cand = theta + step
            c_ll, c_g, c_h = evaluate(cand)
            if np.isfinite(c_ll) and c_ll >= ll - 1e-12 * max(1.0, abs(ll)):
                accepted = True
                damping = damping / 10 if damping > 1e-8 else 0.0
                break
            damping = max(damping * 10, 1e-3)
        if not accepted:
            break
        improved = c_ll - ll
        theta, ll, g, h = cand, c_ll, c_g, c_h
        if np.max(np.abs(step)) < tol or abs(improved) < 1e-13 * max(1.0, abs(ll)):
            break
    return WeibullFit(cols, float(theta[0]), theta[1:p + 1], math.exp(theta[p + 1]), ll)


def weibull_model(df: DataFrame, covariates: Sequence[str], spark: SparkSession,
                  duration: str = "duration_days", event: str = "event"):
    std_df, stats = standardize(df, covariates)
    kept = [c for c in covariates if stats[c][1] > 0]
    fit = fit_weibull(std_df, kept, duration, event)
    mu = F.lit(fit.intercept) + _linear(kept, fit.coef)
    # A shorter predicted median lifetime means a higher risk score.
    scored = std_df.withColumn("_risk", -mu)
    c = concordance(scored, "_risk", duration, event).first()
    rows = [("intercept", fit.intercept)] + [(c_, float(b)) for c_, b in zip(kept, fit.coef)]
    rows += [("shape", fit.shape), ("concordance", c["c_index"])]
    return spark.createDataFrame(rows, "parameter string, value double"), fit, stats


def weibull_cumulative_hazard(fit: WeibullFit, stats: dict, t_days: float):
    """Column expression of H(t) = (t / exp(b0 + xβ))^shape on raw covariates."""
    mu = F.lit(fit.intercept)
    for c, b in zip(fit.covariates, fit.coef):
        m, s = stats[c]
        mu = mu + (F.col(c) - F.lit(m)) / F.lit(s) * F.lit(float(b))
    return F.pow(F.lit(float(t_days)) / F.exp(mu), F.lit(fit.shape))
