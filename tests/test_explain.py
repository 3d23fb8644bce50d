"""Tree SHAP values equal brute-force Shapley values; contributions add up to the score."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from stayline.config import MODEL_FEATURES, SPECIALISTS
from stayline.operators import explain
from stayline.operators.explain import Leaf, ScoreLayers, ensemble_shap, read_trees, score_shap, tree_shap


def _expected(nodes, x, subset):
    """E[tree(x) | x_S] by the path-dependent rule: follow x on S, average by cover elsewhere."""
    def go(nid):
        n = nodes[nid]
        if n["leftChild"] < 0:
            return n["prediction"]
        f, thr = n["featureIndex"], n["leftCategoriesOrThreshold"][0]
        left, right = nodes[n["leftChild"]], nodes[n["rightChild"]]
        if f in subset:
            return go(n["leftChild"] if x[f] <= thr else n["rightChild"])
        c = n["impurityStats"][0]
        return (left["impurityStats"][0] * go(n["leftChild"])
                + right["impurityStats"][0] * go(n["rightChild"])) / c
    return go(0)


def _brute_force(nodes, x, p):
    phi = np.zeros(p)
    for i in range(p):
        others = [j for j in range(p) if j != i]
        for k in range(p):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                phi[i] += w * (_expected(nodes, x, set(s) | {i}) - _expected(nodes, x, set(s)))
    return phi


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    # made-up rows for the test: three features, label driven by two of them
    rnd = random.Random(7)
    rows = []
    for _ in range(300):
        a, b, c = rnd.random(), rnd.random(), float(rnd.randint(0, 4))
        label = 1.0 if a + 0.2 * c + 0.1 * rnd.random() > 1.0 else 0.0
        rows.append((a, b, c, label))
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = GBTClassifier(maxIter=4, maxDepth=3, seed=1, stepSize=0.3).fit(df)
    path = str(tmp_path_factory.mktemp("gbt") / "m")
    model.save(path)
    return model, path, df


def test_tree_shap_matches_brute_force(spark, small_model):
    model, path, df = small_model
    trees, weights = read_trees(spark, path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold").collect()
    by_tree = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], {})[r["id"]] = r.asDict()
    xs = np.array([r["features"].toArray() for r in df.limit(12).collect()])
    phi, _ = ensemble_shap(xs, trees, weights)
    for row, x in enumerate(xs):
        want = sum(2 * w * _brute_force(by_tree[t], x, 3) for t, w in zip(sorted(by_tree), weights))
        assert np.allclose(phi[row], want, atol=1e-9)


def test_shap_adds_up_to_log_odds(spark, small_model):
    model, path, df = small_model
    trees, weights = read_trees(spark, path)
    rows = model.transform(df.limit(20)).select("features", "rawPrediction").collect()
    xs = np.array([r["features"].toArray() for r in rows])
    phi, base = ensemble_shap(xs, trees, weights)
    margins = np.array([2 * r["rawPrediction"][1] for r in rows])
    assert np.allclose(phi.sum(axis=1) + base, margins, atol=1e-9)


def _stump(feature, threshold, low, high):
    """A made-up tree for the test: one split, half the rows on each side."""
    return [Leaf(low, [feature], [[(threshold, True)]], np.array([0.5])),
            Leaf(high, [feature], [[(threshold, False)]], np.array([0.5]))]


def test_a_specialist_with_a_negative_weight_turns_its_features_signs():
    trees = {name: ([_stump(0, 5.0, -1.0, 1.0)], [0.5]) for name in SPECIALISTS}
    weights = dict.fromkeys(SPECIALISTS, 1.0) | {"financial": -2.0}
    x = np.full((2, len(MODEL_FEATURES)), 9.0)
    x[1] = np.nan
    phi, base = score_shap(x, trees, ScoreLayers(weights, {}, 0.3))
    for name, feats in SPECIALISTS.items():
        high, missing = phi[:, MODEL_FEATURES.index(feats[0])]
        assert high * weights[name] > 0 > missing * weights[name]
    p = 1 / (1 + np.exp(-np.array([1.0, -1.0])))
    assert np.allclose(phi.sum(axis=1) + base, 0.3 + sum(weights.values()) * p)


def test_a_leaf_is_worked_out_once_per_combination_and_not_per_row(monkeypatch):
    # made-up leaf for the test: three features, one of them tested twice
    leaf = Leaf(0.7, [2, 0, 1], [[(0.5, True), (0.2, False)], [(0.4, False)], [(0.6, True)]],
                np.array([0.3, 0.6, 0.5]))
    x = np.random.default_rng(3).random((500, 3))
    one_by_one = np.vstack([tree_shap(row[None], [leaf])[0] for row in x])
    rows, path_shap = [], explain._path_shap
    monkeypatch.setattr(explain, "_path_shap", lambda ones, leaf: rows.append(len(ones)) or path_shap(ones, leaf))
    assert np.allclose(tree_shap(x, [leaf])[0], one_by_one, atol=1e-12)
    assert rows == [2 ** 3]
