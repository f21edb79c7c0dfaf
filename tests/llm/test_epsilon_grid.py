import numpy as np

from drillyard.llm import epsilon_grid


def vectors():
    """Clusters around random centres, copies, and vectors that must link with nothing."""
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for centre in rng.normal(size=(12, 16)):
            for _ in range(int(rng.integers(1, 9))):
                rows.append(((centre + rng.normal(size=16) * 0.12).tolist(), label))
    rows += [rows[k] for k in (0, 0, 3, 5)] + [([2 * x for x in rows[3][0]], 0)]
    rows += [(None, 1), ([0.0] * 16, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None, 1.0], 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([], 1), ([float("inf")] + [0.0] * 15, 0)]
    return [(int(k), *r) for k, r in zip(rng.permutation(len(rows)), rows, strict=True)]


def expected(rows):
    links = {r[0]: set() for r in rows}
    sound = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    for a in sound:
        for b in sound:
            if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                    links[a[0]].add(b[0])
    group = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            if (k := todo.pop()) not in group:
                group[k] = start
                todo += links[k]
    return {k: (len(v), group[k]) for k, v in links.items()}


def test_links_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(epsilon_grid, "BLOCK_ROWS", 16)
    monkeypatch.setattr(epsilon_grid, "LEAF_ROWS", 4)
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in epsilon_grid.near_duplicate_vectors(table).collect()}
    assert found == expected(rows)
    assert sum(n > 0 for n, _ in found.values()) > 20


def test_no_vectors(spark):
    assert epsilon_grid.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
