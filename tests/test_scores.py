"""Ranking metrics on per-score tables agree with brute-force definitions."""

import random
from decimal import Decimal

import pytest

from stayline.operators import scores


def _rows(seed, n=200, versions=("a", "b")):
    # made-up scores for the test, with many ties (two decimals only)
    rnd = random.Random(seed)
    out = []
    pid = 0
    for v in versions:
        for _ in range(n):
            pid += 1
            p = Decimal(rnd.randint(0, 20)) / Decimal(20)
            y = 1 if rnd.random() < float(p) * 0.8 else 0
            out.append((v, pid, p.quantize(Decimal("0.0001")), y))
    return out


@pytest.fixture(scope="module")
def frame(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "model_version string, prediction_id long, "
                                     "churn_probability decimal(5,4), y int")
    return rows, df


def test_roc_auc_counts_ties_half(frame):
    rows, df = frame
    got = {r["model_version"]: r["roc_auc"] for r in scores.roc_auc(df).collect()}
    for v in got:
        pos = [float(p) for vv, _, p, y in rows if vv == v and y == 1]
        neg = [float(p) for vv, _, p, y in rows if vv == v and y == 0]
        s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[v] == pytest.approx(s / (len(pos) * len(neg)))


def test_average_precision_steps_over_distinct_scores(frame):
    rows, df = frame
    got = {r["model_version"]: r["average_precision"] for r in scores.average_precision(df).collect()}
    for v in got:
        mine = [(float(p), y) for vv, _, p, y in rows if vv == v]
        total_pos = sum(y for _, y in mine)
        ap = 0.0
        for s in sorted({p for p, _ in mine}, reverse=True):
            above = [y for p, y in mine if p >= s]
            at = sum(y for p, y in mine if p == s)
            ap += sum(above) / len(above) * at / total_pos
        assert got[v] == pytest.approx(ap)


def test_precision_top_fraction_breaks_ties_by_id(frame):
    rows, df = frame
    got = {r["model_version"]: (r["k"], r["precision"])
           for r in scores.precision_top_fraction(df).collect()}
    for v, (k, prec) in got.items():
        mine = sorted(((-float(p), pid, y) for vv, pid, p, y in rows if vv == v))
        kk = int(0.2 * len(mine))
        assert k == kk
        assert prec == pytest.approx(sum(y for _, _, y in mine[:kk]) / kk)


def test_precision_top_fraction_needs_five_rows(spark):
    df = spark.createDataFrame([("a", i, Decimal("0.5"), 1) for i in range(4)],
                               "model_version string, prediction_id long, "
                               "churn_probability decimal(5,4), y int")
    assert scores.precision_top_fraction(df).first()["precision"] is None


def test_precision_top_fraction_with_one_dominant_score(spark):
    # made-up scores for the test: most rows share one score, so the cut falls
    # inside that group and only part of it counts
    rnd = random.Random(5)
    rows = [("a", i, Decimal("0.5000"), rnd.randint(0, 1)) for i in range(1, 601)]
    rows += [("a", 1000 + i, Decimal("0.9000"), 1) for i in range(50)]
    rows += [("a", 2000 + i, Decimal("0.1000"), 0) for i in range(150)]
    df = spark.createDataFrame(rows, "model_version string, prediction_id long, "
                                     "churn_probability decimal(5,4), y int")
    got = scores.precision_top_fraction(df, ranges=7).first()
    ordered = sorted(rows, key=lambda r: (-float(r[2]), r[1]))
    k = int(0.2 * len(rows))
    assert got["k"] == k
    assert got["precision"] == pytest.approx(sum(r[3] for r in ordered[:k]) / k)
