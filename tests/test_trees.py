"""Tree-ensemble scoring and exact path-dependent Shapley values."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import trees

INPUTS = ["a", "b", "c"]

# One tree of weight 1 over inputs a and b (c unused); rows go left on <=.
FIXTURE_NODES = pd.DataFrame(
    [("m", 0, 0, "a", 0.5, 1, 2, 100.0, None, 1.0),
     ("m", 0, 1, None, None, None, None, 50.0, 10.0, 1.0),
     ("m", 0, 2, "b", 0.5, 3, 4, 50.0, None, 1.0),
     ("m", 0, 3, None, None, None, None, 30.0, 20.0, 1.0),
     ("m", 0, 4, None, None, None, None, 20.0, 70.0, 1.0)],
    columns=["model_name", "tree_id", "node_id", "feature", "threshold", "left_child",
             "right_child", "cover", "value", "tree_weight"])


def test_fixture_predictions_and_contributions():
    model = trees.compile_trees(FIXTURE_NODES, INPUTS, "m")
    X = np.array([[1, 1, 0], [1, 0, 0], [0, 1, 0], [0, 0, 0]], dtype=float)
    assert model.base_value == pytest.approx(25.0)
    np.testing.assert_allclose(model.predict(X), [70, 20, 10, 10])
    phi, pred = model.shapley(X, 3)
    np.testing.assert_allclose(pred, [70, 20, 10, 10])
    np.testing.assert_allclose(phi, [[22.5, 22.5, 0], [10, -15, 0], [-22.5, 7.5, 0],
                                     [-10, -5, 0]], atol=1e-12)


def random_tree_nodes(rng, n_trees, depth, n_inputs, model="r"):
    rows = []
    for t in range(n_trees):
        counter = [0]

        def grow(d, cover):
            nid = counter[0]
            counter[0] += 1
            if d == depth or cover < 2 or rng.random() < 0.15:
                rows.append((model, t, nid, None, None, None, None, float(cover),
                             float(rng.normal(0, 10)), 0.5 + t))
                return nid
            left_cover = int(rng.integers(1, cover))
            f = f"x{int(rng.integers(0, n_inputs))}"
            thr = float(rng.uniform(0, 1))
            idx = len(rows)
            rows.append(None)
            left = grow(d + 1, left_cover)
            right = grow(d + 1, cover - left_cover)
            rows[idx] = (model, t, nid, f, thr, left, right, float(cover), None, 0.5 + t)
            return nid

        grow(0, 1000)
    return pd.DataFrame(rows, columns=FIXTURE_NODES.columns)


def brute_force(nodes, x, names):
    """Shapley values by enumerating every subset of inputs (definition, no shortcut)."""
    pos = {n: i for i, n in enumerate(names)}
    by_key = {(r.tree_id, r.node_id): r for r in nodes.itertuples(index=False)}
    tree_ids = sorted(nodes.tree_id.unique())

    def expect(t, nid, known):
        r = by_key[(t, nid)]
        if r.feature is None or (isinstance(r.feature, float) and math.isnan(r.feature)):
            return r.value
        j = pos[r.feature]
        if j in known:
            child = r.left_child if x[j] <= r.threshold else r.right_child
            return expect(t, int(child), known)
        lc, rc = by_key[(t, int(r.left_child))], by_key[(t, int(r.right_child))]
        return (lc.cover * expect(t, int(r.left_child), known)
                + rc.cover * expect(t, int(r.right_child), known)) / r.cover

    def v(known):
        return sum(by_key[(t, 0)].tree_weight * expect(t, 0, known) for t in tree_ids)

    k = len(names)
    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for size in range(k):
            w = math.factorial(size) * math.factorial(k - size - 1) / math.factorial(k)
            for s in itertools.combinations(others, size):
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi, v(set()), v(set(range(k)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shapley_matches_subset_enumeration(seed):
    rng = np.random.default_rng(seed)
    names = [f"x{i}" for i in range(5)]
    nodes = random_tree_nodes(rng, n_trees=3, depth=4, n_inputs=4)
    model = trees.compile_trees(nodes, names, "r")
    X = rng.uniform(0, 1, size=(6, 5))
    phi, pred = model.shapley(X, 5)
    for r in range(len(X)):
        exact, base, full = brute_force(nodes, X[r], names)
        np.testing.assert_allclose(phi[r], exact, atol=1e-9)
        assert model.base_value == pytest.approx(base)
        assert pred[r] == pytest.approx(full)
    np.testing.assert_allclose(phi[:, 4], 0.0)
    np.testing.assert_allclose(model.predict(X), pred)
    np.testing.assert_allclose(model.base_value + phi.sum(axis=1), pred, atol=1e-9)


def test_cyclic_models_are_rejected():
    cyclic = FIXTURE_NODES.copy()
    cyclic.loc[cyclic.node_id == 2, "left_child"] = 0
    with pytest.raises(trees.ModelError):
        trees.compile_trees(cyclic, INPUTS, "m")


def test_spark_stages_match_kernels_and_chunks_add_up(spark):
    rng = np.random.default_rng(7)
    names = [f"x{i}" for i in range(5)]
    nodes = random_tree_nodes(rng, n_trees=6, depth=4, n_inputs=5)
    X = rng.uniform(0, 1, size=(40, 5))
    rows = spark.createDataFrame(pd.DataFrame(X, columns=names).assign(rid=range(40)))
    node_df = spark.createDataFrame(nodes)
    whole = trees.load_model_chunks(node_df, "r", names)
    assert len(whole) == 1
    per_tree = trees.load_model_chunks(node_df, "r", names, max_nodes_per_chunk=40)
    assert len(per_tree) > 1
    expected = whole[0].predict(X)
    for chunks in (whole, per_tree):
        got = (trees.score(rows, chunks, names).orderBy("rid").toPandas()["prediction"])
        np.testing.assert_allclose(got, expected, atol=1e-9)
        wide = trees.shapley_values(rows, chunks, names).orderBy("rid").toPandas()
        phi = wide[[f"phi_{i}" for i in range(5)]].to_numpy()
        np.testing.assert_allclose(wide["base_value"] + phi.sum(axis=1), expected, atol=1e-9)
    # Per-round errors: the last round equals the full model's error.
    rows_l = rows.withColumn("label", rows["x0"] * 10)
    curve = (trees.round_errors(rows_l, per_tree, "label", names).groupBy("trees")
             .sum("sse", "n").orderBy("trees").toPandas())
    assert list(curve["trees"]) == list(range(1, 7))
    y = X[:, 0] * 10
    assert curve["sum(sse)"].iloc[-1] == pytest.approx(((y - expected) ** 2).sum())
    assert curve["sum(n)"].iloc[0] == 40


@pytest.mark.parametrize("depth", [0, 2, 7])
def test_deep_trees_match_subset_enumeration(monkeypatch, depth):
    monkeypatch.setattr(trees, "TABLE_CELLS", 0)
    rng = np.random.default_rng(depth)
    names = [f"x{i}" for i in range(6)]
    nodes = random_tree_nodes(rng, n_trees=3, depth=depth, n_inputs=5)
    nodes.loc[(nodes.tree_id == 0) & (nodes.node_id == 1), "cover"] = 1e-3      # hardly any training rows
    model = trees.compile_trees(nodes, names, "r")
    X = rng.uniform(0, 1, size=(5, 6))
    phi, pred = model.shapley(X, 6)
    for row, found in zip(X, phi):
        np.testing.assert_allclose(found, brute_force(nodes, row, names)[0], atol=1e-9)
    np.testing.assert_allclose(pred, model.predict(X))


def test_models_are_scored_in_one_pass(spark):
    rng = np.random.default_rng(12)
    names = [f"x{i}" for i in range(5)]
    nodes = pd.concat([random_tree_nodes(rng, 3, 3, 5, "one"), random_tree_nodes(rng, 4, 2, 5, "two")])
    X = rng.uniform(0, 1, size=(30, 5))
    rows = spark.createDataFrame(pd.DataFrame(X, columns=names).assign(rid=range(30))).repartition(3)
    node_df = spark.createDataFrame(nodes)
    models = {m: trees.load_model_chunks(node_df, m, names, max_nodes_per_chunk=12) for m in ("two", "one")}
    scored = trees.score_models(rows, models, names)
    for r in scored.collect():
        assert r.predictions == pytest.approx([sum(c.predict(X[[r.rid]])[0] for c in models[m]) for m in models])
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1


def test_undefined_parts_give_null_results_not_failures(spark):
    names = INPUTS
    broken = FIXTURE_NODES.copy()
    broken.loc[broken.node_id == 4, "value"] = None          # a leaf without a value
    model = trees.compile_trees(broken, names, "m")
    assert model.undefined_parts == 1
    X = np.array([[1, 1, 0], [1, 0, 0], [0, 1, 0]], dtype=float)
    pred = model.predict(X)
    assert np.isnan(pred[0]) and list(pred[1:]) == [20.0, 10.0]
    phi, _ = model.shapley(X, 3)
    assert np.isnan(phi).all()
    rows = spark.createDataFrame(pd.DataFrame(X, columns=names).assign(rid=[0, 1, 2]))
    nodes_df = spark.createDataFrame(broken.astype(object).where(broken.notna(), None),
                                     "model_name string, tree_id int, node_id int, "
                                     "feature string, threshold double, left_child int, "
                                     "right_child int, cover double, value double, "
                                     "tree_weight double")
    chunks = trees.load_model_chunks(nodes_df, "m", names)
    got = {r["rid"]: r["prediction"] for r in trees.score(rows, chunks, names).collect()}
    assert got == {0: None, 1: 20.0, 2: 10.0}
    wide = trees.shapley_values(rows, chunks, names).collect()
    assert all(r["phi_0"] is None and r["base_value"] is None for r in wide)
    # A missing child and a missing root are undefined too.
    no_child = FIXTURE_NODES.copy()
    no_child.loc[no_child.node_id == 2, "right_child"] = 9
    assert trees.compile_trees(no_child, names, "m").undefined_parts == 1
    no_root = FIXTURE_NODES[FIXTURE_NODES.node_id != 0]
    assert np.isnan(trees.compile_trees(no_root, names, "m").predict(X)).all()


def test_conditions_shared_by_leaves_are_tried_once():
    rows = [("a", 0.0, 1, 2), ("b", 1.0, 3, 4), ("b", 2.0, 5, 6)] + [(None, None, None, None)] * 4
    nodes = pd.DataFrame(rows, columns=["feature", "threshold", "left_child", "right_child"], dtype=object)
    nodes = nodes.assign(model_name="m", tree_id=0, node_id=range(7), tree_weight=1.0,
                         cover=[8.0, 5.0, 3.0, 2.0, 3.0, 1.0, 2.0], value=[None, None, None, 1.0, 2.0, 4.0, 8.0])
    model = trees.compile_trees(nodes, ["a", "b"], "m")
    conditions, *_, slots, per_input = model._pattern_plan(2)
    assert len(conditions) == 6 and slots.shape == (4, 2) and set(per_input) == {0, 1}
    phi, predicted = model.shapley(np.array([[0.0, 1.0], [1.0, 3.0], [np.nan, 0.0]]), 2)
    assert predicted.tolist() == [1.0, 8.0, 0.0]
    np.testing.assert_allclose(phi[:2].sum(1) + model.base_value, predicted[:2])


def test_neighbouring_leaves_are_read_together():
    level = [int(np.log2(node + 1)) for node in range(63)]
    splits = [("r", 0, n, f"x{level[n]}", n / 31, 2 * n + 1, 2 * n + 2, 2.0 ** (5 - level[n]), None, 1.0) for n in range(31)]
    leaves = [("r", 0, n, None, None, None, None, 1.0, float(n % 7), 1.0) for n in range(31, 63)]
    nodes, names = pd.DataFrame(splits + leaves, columns=FIXTURE_NODES.columns), [f"x{i}" for i in range(5)]
    model, x = trees.compile_trees(nodes, names, "r"), np.random.default_rng(9).random((20, 5))
    phi, predicted = model.shapley(x, 5)
    assert len(model._group_plan(5)[3]) == 8      # for 32 leaves
    np.testing.assert_allclose(predicted, model.predict(x))
    np.testing.assert_allclose(phi[0], brute_force(nodes, x[0], names)[0], atol=1e-9)
