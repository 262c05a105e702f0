"""Survival and logistic fits against sums over single rows and single deaths."""

import numpy as np
import pytest
from faultline.operators.survival import _efron, _tied_sums, fit_cox, fit_weibull


@pytest.fixture(scope="module")
def lives(spark):
    rnd = np.random.default_rng(4)
    x = rnd.normal(size=(600, 2))
    days = np.ceil(rnd.exponential(30, 600) * np.exp(-x[:, 0] / 2)).astype(int)
    event = (rnd.random(600) < 0.6).astype(int)
    rows = [(float(a), float(b), int(t), int(e)) for (a, b), t, e in zip(x, days, event)]
    return x, days, event, spark.createDataFrame(rows, "a double, b double, duration_days long, event int").repartition(5)


def efron(x, days, event, beta, l2):
    """Log-likelihood of Efron's method, one death after another."""
    w = np.exp(x @ beta)
    total = -len(days) * l2 * beta @ beta / 2
    for t in np.unique(days[event == 1]):
        dead = (days == t) & (event == 1)
        for k in range(dead.sum()):
            total -= np.log(w[days >= t].sum() - k / dead.sum() * w[dead].sum())
        total += (x[dead] @ beta).sum()
    return total


def slope(f, at, step=1e-5):
    return np.array([(f(at + step * d) - f(at - step * d)) / (2 * step) for d in np.eye(len(at))])


def test_cox_step_and_result(lives):
    x, days, event, frame = lives
    at = np.array([0.3, -0.2])
    ll, gradient, hessian = _efron(frame, ["a", "b"], at, "duration_days", "event", 600, 0.1)
    assert ll == pytest.approx(efron(x, days, event, at, 0.1))
    assert gradient == pytest.approx(slope(lambda b: efron(x, days, event, b, 0.1), at), abs=1e-4)
    assert hessian == pytest.approx(slope(lambda b: slope(lambda c: efron(x, days, event, c, 0.1), b), at), rel=1e-3, abs=0.05)
    fit = fit_cox(frame, ["a", "b"])
    assert slope(lambda b: efron(x, days, event, b, 0.1), fit.coef) == pytest.approx([0, 0], abs=1e-4)


def test_sums_over_tied_deaths():
    ratio = np.array([1.0, 5.5, 12.0, 40.0, 5000.25, 1e9])
    deaths = np.array([1, 5, 12, 40, 4000, 3])
    want = [[f(r - np.arange(d)).sum() for r, d in zip(ratio, deaths)] for f in (np.log, lambda v: 1 / v, lambda v: 1 / v**2)]
    assert np.allclose(_tied_sums(ratio, deaths), want, rtol=1e-11)


def test_weibull_is_at_its_maximum(lives):
    x, days, event, frame = lives
    fit = fit_weibull(frame, ["a", "b"])

    def ll(theta):
        z = (np.log(days) - theta[0] - x @ theta[1:3]) / np.exp(theta[3])
        return (event * (z - theta[3]) - np.exp(z)).sum() - 600 * 0.1 * theta[1:3] @ theta[1:3] / 2

    assert slope(ll, np.r_[fit.intercept, fit.coef, np.log(fit.sigma)]) == pytest.approx([0] * 4, abs=1e-3)
