"""Per-feature contributions to the issued churn score, and the top reasons.

Two steps lead from the features to the score's log-odds.

The specialists' log-odds are split by exact path-dependent Tree SHAP values
(Lundberg, Erion and Lee, 2018), summed over each specialist's trees.  For a
leaf with value v whose path tests the features U (m = |U|), with o_j(x) = 1
when x satisfies every test on feature j along the path and z_j the product of
the cover fractions of those tests, feature i in U receives

    v * (o_i - z_i) * sum_k W(k, m) * [t^k] prod_{j in U, j != i} (z_j + o_j t),
    W(k, m) = k! (m - k - 1)! / m!

The polynomial product is expanded with a short recurrence over whole arrays.
It depends only on which of U a row satisfies, so a batch of members needs it
once per leaf and combination, and each member only looks its values up.

The meta-learner and the calibrator are linear in the specialists'
probabilities and in the features passed straight to the meta-learner.  Each
specialist's share of the score is handed down to its features in proportion to
their Tree SHAP values (Chen, Lundberg and Lee, 2022); a specialist with a
negative weight therefore turns its features' signs.  Contributions and base
add up to the log-odds of the probability before rounding.

The trees (a model-sized table, bounded by tree count and depth) are read from
the saved bundle and broadcast.  Members are explained where they live, and
only the model features pass through Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.config import MODEL_FEATURES, PASSTHROUGH_FEATURES, SPECIALISTS
from stayline.operators.model import SENTINEL, StackedModel

# Below this distance from the expected log-odds, the sigmoid's slope stands in
# for its difference quotient.
_FLAT = 1e-6


@dataclass
class Leaf:
    value: float
    features: list[int]          # unique feature indices on the path
    tests: list[list[tuple]]     # per feature: (threshold, goes_left) tests
    zero: np.ndarray             # per feature: product of cover fractions


def read_trees(spark: SparkSession, model_path: str) -> tuple[list[list[Leaf]], list[float]]:
    """Leaves of every tree of a saved boosted model, with the tree weights."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold").collect()
    meta = spark.read.parquet(f"{model_path}/treesMetadata").collect()
    weights = {r[0]: float(r[2]) for r in meta}
    by_tree: dict[int, dict[int, object]] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], {})[r["id"]] = r
    trees = []
    for tid in sorted(by_tree):
        trees.append(_leaves(by_tree[tid]))
    return trees, [weights[t] for t in sorted(by_tree)]


def _leaves(nodes: dict) -> list[Leaf]:
    out: list[Leaf] = []

    def cover(n) -> float:
        return float(n["impurityStats"][0]) if n["impurityStats"] else 1.0

    def walk(nid: int, path: list[tuple]) -> None:
        n = nodes[nid]
        if n["leftChild"] < 0:
            feats: dict[int, list] = {}
            zero: dict[int, float] = {}
            for f, thr, left, frac in path:
                feats.setdefault(f, []).append((thr, left))
                zero[f] = zero.get(f, 1.0) * frac
            order = list(feats)
            out.append(Leaf(float(n["prediction"]), order, [feats[f] for f in order],
                            np.array([zero[f] for f in order])))
            return
        thr = float(n["leftCategoriesOrThreshold"][0])
        c = max(cover(n), 1e-12)
        for child, left in ((n["leftChild"], True), (n["rightChild"], False)):
            walk(child, path + [(n["featureIndex"], thr, left, cover(nodes[child]) / c)])

    walk(0, [])
    return out


def _weights(m: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                     for k in range(m)])


def _path_shap(ones: np.ndarray, leaf: Leaf) -> np.ndarray:
    """What each feature on ``leaf``'s path receives (n x m), by which of them a row satisfies."""
    n, m = ones.shape
    coef = np.zeros((n, m, m))      # a polynomial per row and receiving feature
    coef[:, :, 0] = 1.0
    for j in range(m):
        product = coef * leaf.zero[j]
        product[:, :, 1:] += coef[:, :, :-1] * ones[:, j, None, None]
        product[:, j] = coef[:, j]
        coef = product
    return leaf.value * (ones - leaf.zero) * (coef @ _weights(m))


def tree_shap(x: np.ndarray, leaves: list[Leaf]) -> tuple[np.ndarray, float]:
    """Path-dependent SHAP values of one tree for rows ``x`` (n x features), and the
    tree's expected value."""
    n, p = x.shape
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros((p, n))
    base = 0.0
    for leaf in leaves:
        m = len(leaf.features)
        base += leaf.value * float(np.prod(leaf.zero)) if m else leaf.value
        if m == 0:
            continue
        ones = np.ones((m, n), dtype=bool)
        for ok, f, tests in zip(ones, leaf.features, leaf.tests):
            for thr, left in tests:
                ok &= (columns[f] <= thr) if left else (columns[f] > thr)
        if 2 ** m < n:
            # rows outnumber the combinations of satisfied features, so each of these is worked out once
            places = np.arange(m)
            shares = _path_shap((np.arange(2 ** m)[:, None] >> places & 1).astype(float), leaf).T
            row = (ones * (1 << places)[:, None]).sum(axis=0)
            for f, share in zip(leaf.features, shares):
                phi[f] += share[row]
        else:
            phi[leaf.features] += _path_shap(ones.T.astype(float), leaf).T
    return phi.T, base


def ensemble_shap(x: np.ndarray, trees: list[list[Leaf]], weights: list[float]
                  ) -> tuple[np.ndarray, float]:
    """Log-odds SHAP values of a boosted model: 2 * weight * tree SHAP, summed."""
    total = np.zeros(x.shape)
    base = 0.0
    for leaves, wt in zip(trees, weights):
        phi, b = tree_shap(x, leaves)
        total += 2.0 * wt * phi
        base += 2.0 * wt * b
    return total, base


def model_trees(spark: SparkSession, bundle_path: str) -> dict:
    return {name: read_trees(spark, f"{bundle_path}/specialists/{name}")
            for name in SPECIALISTS}


@dataclass(frozen=True)
class ScoreLayers:
    """The layers above the specialists as one linear function of the score's log-odds."""
    specialists: dict[str, float]               # weight of each specialist's probability
    features: dict[str, tuple[float, float]]    # weight and median of each feature passed on
    constant: float


def score_layers(model: StackedModel) -> ScoreLayers:
    """Meta-learner and calibrator multiplied out."""
    scale = float(model.calibrator.coefficients[0])
    weights = [scale * float(w) for w in model.meta.coefficients.toArray()]
    return ScoreLayers(
        dict(zip(SPECIALISTS, weights)),
        {f: (w, float(model.medians[f]))
         for f, w in zip(PASSTHROUGH_FEATURES, weights[len(SPECIALISTS):])},
        scale * model.meta.intercept + model.calibrator.intercept)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def score_shap(x: np.ndarray, trees: dict, layers: ScoreLayers) -> tuple[np.ndarray, float]:
    """Contributions to the score's log-odds (n x features), and their common base.

    ``x`` holds the model features in their registered order, NaN where missing.
    """
    seen = np.where(np.isnan(x), SENTINEL, x)
    total = np.zeros(x.shape)
    base = layers.constant
    for name, feats in SPECIALISTS.items():
        at = [MODEL_FEATURES.index(f) for f in feats]
        phi, expected = ensemble_shap(seen[:, at], *trees[name])
        shift = phi.sum(axis=1)
        usual = _sigmoid(expected)
        flat = np.abs(shift) < _FLAT
        slope = np.where(flat, usual * (1 - usual),
                         (_sigmoid(expected + shift) - usual) / np.where(flat, 1.0, shift))
        total[:, at] += layers.specialists[name] * slope[:, None] * phi
        base += layers.specialists[name] * usual
    for f, (weight, median) in layers.features.items():
        i = MODEL_FEATURES.index(f)
        total[:, i] += weight * (np.where(np.isnan(x[:, i]), median, x[:, i]) - median)
        base += weight * median
    return total, float(base)


def attributions(df: DataFrame, model: StackedModel, bundle_path: str) -> DataFrame:
    """``df`` plus ``shap_<feature>`` per model feature and ``score_base``, in log-odds.

    They add up to the log-odds of ``model``'s probability for the row.  A
    missing feature counts as the model sees it: as the sentinel in the trees,
    as the training median in the meta-learner.
    """
    spark = df.sparkSession
    layers, trees = score_layers(model), model_trees(spark, bundle_path)
    _, base = score_shap(np.full((1, len(MODEL_FEATURES)), np.nan), trees, layers)
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("array<double>")
    def contributions(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(MODEL_FEATURES))
        phi, _ = score_shap(x, shared.value, layers)
        ends = np.arange(len(rows) + 1, dtype=np.int32) * len(MODEL_FEATURES)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(phi.ravel()))

    types = dict(df.dtypes)
    inputs = F.array(*[(F.col(f).cast("int") if types[f] == "boolean" else F.col(f)).cast("double")
                       for f in MODEL_FEATURES])
    # as a deterministic function it would run again for every filter on what follows from it,
    # such as the one on empty arrays that exploding the top reasons brings along
    once = contributions.asNondeterministic()
    return df.withColumn("_contributions", once(inputs)).select(
        *df.columns, *[F.col("_contributions")[i].alias(f"shap_{f}")
                       for i, f in enumerate(MODEL_FEATURES)],
        F.lit(base).alias("score_base"))


def reasons_array(df: DataFrame) -> Column:
    """array<struct<feature, value, impact>> of all features, from value and shap columns."""
    types = dict(df.dtypes)
    return F.array(*[F.struct(F.lit(f).alias("feature"),
                              (F.col(f).cast("int") if types[f] == "boolean" else F.col(f))
                              .cast("double").alias("value"),
                              F.col(f"shap_{f}").alias("impact")) for f in MODEL_FEATURES])


def top_k(reasons: Column, k: int = 3) -> Column:
    """The ``k`` largest attributions by magnitude (ties by feature name), impact to 4 places."""
    ranked = F.array_sort(F.transform(reasons, lambda r: F.struct(
        (-F.abs(r["impact"])).alias("order"), r["feature"].alias("feature"),
        r["value"].alias("value"), r["impact"].alias("impact"))))
    return F.transform(F.slice(ranked, 1, k), lambda r: F.struct(
        r["feature"].alias("feature"), r["value"].alias("value"),
        F.round(r["impact"], 4).alias("impact")))
