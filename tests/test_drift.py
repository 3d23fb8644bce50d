"""PSI with exact interpolated deciles agrees with a numpy implementation."""

import math
import random

import numpy as np
import pytest

from stayline.config import DEFAULT
from stayline.operators.drift import psi_table
from stayline.operators.features import ALL_FEATURE_COLUMNS
from stayline.plans.layers import Layers
from stayline.plans.score_jobs import scoring_day_drift, scoring_features


def _psi(expected, actual, bins=10):
    e = np.array([v for v in expected if v is not None], dtype=float)
    a = np.array([v for v in actual if v is not None], dtype=float)
    if len(e) < 10 or len(a) < 10:
        return 0.0
    edges = np.unique(np.percentile(e, np.linspace(0, 100, bins + 1)))
    if len(edges) < 2:
        return 0.0

    def counts(x):
        x = x[(x >= edges[0]) & (x <= edges[-1])]
        idx = np.searchsorted(edges, x, side="right") - 1
        idx[x == edges[-1]] = len(edges) - 2
        return np.bincount(idx, minlength=len(edges) - 1)

    ce, ca = counts(e), counts(a)
    k = len(edges) - 1
    se = (ce + 1e-6) / (ce.sum() + 1e-6 * k)
    sa = (ca + 1e-6) / (ca.sum() + 1e-6 * k)
    return round(float(np.sum((sa - se) * np.log(sa / se))), 4)


@pytest.mark.parametrize("seed", [1, 2])
def test_psi_matches_numpy(spark, seed):
    rnd = random.Random(seed)
    # made-up feature values for the test: a shifted continuous, a small-count and a sparse one
    base = [(rnd.gauss(0, 1), float(rnd.randint(0, 5)), None if rnd.random() < 0.5 else 1.0)
            for _ in range(500)]
    cur = [(rnd.gauss(0.4, 1.2), float(rnd.randint(0, 7)), None if rnd.random() < 0.95 else 2.0)
           for _ in range(300)]
    schema = "x double, n double, s double"
    got = {r["feature"]: r["psi"] for r in psi_table(
        spark.createDataFrame(base, schema), spark.createDataFrame(cur, schema),
        ["x", "n", "s"]).collect()}
    for i, f in enumerate(["x", "n", "s"]):
        want = _psi([r[i] for r in base], [r[i] for r in cur])
        assert math.isclose(got[f], want, abs_tol=1e-4), (f, got[f], want)


def test_open_ended_bins_keep_values_outside_the_baseline_range(spark):
    # made-up values for the test: the current side lies mostly above the baseline
    base = [(float(i % 20),) for i in range(200)]
    cur = [(float(i % 40),) for i in range(200)]
    b = spark.createDataFrame(base, "x double")
    c = spark.createDataFrame(cur, "x double")
    closed = psi_table(b, c, ["x"]).first()["psi"]
    opened = psi_table(b, c, ["x"], open_ended=True).first()["psi"]
    assert opened > closed


def test_drift_of_the_scored_members_matches_numpy(spark, sf0001):
    lay = Layers(spark, sf0001)
    first, end = DEFAULT.drift_baseline
    samples = [r for r in lay.samples.collect() if first <= r["reference_date"] < end]
    members = scoring_features(lay, DEFAULT.cutoff).collect()
    report = {r["feature"]: r for r in scoring_day_drift(spark, sf0001).collect()}
    assert set(report) == set(ALL_FEATURE_COLUMNS)
    for f, r in report.items():
        base = [float(x[f]) for x in samples if x[f] is not None]
        now = [float(x[f]) for x in members if x[f] is not None]
        assert (r["baseline_values"], r["current_values"]) == (len(base), len(now))
        assert math.isclose(r["psi"], _psi(base, now), abs_tol=1e-4), f
        assert math.isclose(r["current_mean"], np.mean(now)) if now else r["current_mean"] is None


def test_a_scoring_day_inside_the_baseline_period_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        scoring_day_drift(spark, sf0001, as_of=DEFAULT.drift_baseline[0])
