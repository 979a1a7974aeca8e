import numpy as np

from rankfold.llm import neighbours


def exact(rows, least):
    ok = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if k else None for (_, v), k in zip(rows, ok)]
    near = [[i != j and ok[i] and ok[j] and len(a) == len(b) and a @ b >= least for j, b in enumerate(unit)] for i, a in enumerate(unit)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if j == i or near[i][j]) for i in range(len(rows))]
    return {(i, sum(near[n]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[n])) for n, (i, _) in enumerate(rows)}


def test_links_and_components_match_comparing_all_pairs(spark):
    """Scattered vectors, clusters larger than a list, copies and unusable vectors."""
    rng = np.random.default_rng(1)
    rows = [rng.normal(size=16) for _ in range(60)]
    for size in (2, 5, 60):
        centre = rng.normal(size=16)
        rows += [centre + rng.normal(size=16) * 0.12 for _ in range(size)]
    rows += [rows[0], rows[0], rows[61]]
    rows = [[float(np.float32(x)) for x in v] for v in rows]
    rows += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.1]]
    rows = [(1000 - i, v) for i, v in enumerate(rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = neighbours.near_duplicates(table).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in out} == exact(rows, 0.95)
    assert all(r.kept == (r.vec_id == r.component_id) for r in out)


def test_tiles_count_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.ones(8) + rng.normal(size=8) * 0.2]) for i in range(40)]
    members = spark.createDataFrame([(1, i, v, 1) for i, v in rows], "root long, node long, v array<double>, copies long")
    near = np.array([v / np.linalg.norm(v) for _, v in rows])
    expected = (near @ near.T >= 0.95).sum(1).tolist()
    assert [r.links for r in neighbours.count_links(members, 0.95).orderBy("node").collect()] == expected


def test_empty_table(spark):
    assert neighbours.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_pairs_inside_a_crowded_topic_are_found(spark, monkeypatch):
    """All vectors lie near one direction, so the first hyperplanes leave them together."""
    monkeypatch.setattr(neighbours, "TILE", 16)
    rng = np.random.default_rng(3)
    topic = np.ones(32) * 1.2
    firsts = [topic + rng.normal(size=32) for _ in range(700)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(firsts + [v + rng.normal(size=32) * 0.2 for v in firsts])]
    out = neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    near = np.array([v / np.linalg.norm(v) for _, v in rows])
    expected = (near @ near.T >= 0.95).sum(1) - 1
    assert expected.sum() > 1000
    assert sum(r.n_links for r in out) >= 0.99 * expected.sum()


def test_a_crowded_bucket_is_split_so_that_near_pairs_meet(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 16)
    rng = np.random.default_rng(4)
    firsts = 2 + rng.normal(size=(700, 32))
    rows = [(i, 32, [float(x) for x in v]) for i, v in enumerate(np.concatenate([firsts, firsts + rng.normal(size=(700, 32)) * 0.1]))]
    edges = neighbours.seeds(spark.createDataFrame(rows, "node long, size int, v array<double>"), 3, 0, least=0.95)
    assert edges.where("b - a = 700").select("a").distinct().count() > 500


def test_copies_do_not_hide_lost_links(spark):
    """One vector has thousands of copies; the only link between different vectors was lost."""
    vectors = spark.createDataFrame([(0, 2, [1.0, 0.0], 5000), (1, 2, [0.0, 1.0], 1), (2, 2, [0.01, 1.0], 1)], "node long, size int, v array<double>, copies long")
    counted = spark.createDataFrame([], "node long, links long, different long")
    assert neighbours.audit(vectors, counted, 0.95) == 0


def test_more_hyperplanes_take_more_tables():
    for bits in (1, 4, 16, 24):
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** neighbours.tables_for(bits, 0.95) <= 0.002
