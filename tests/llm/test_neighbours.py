import numpy as np

from starkiln.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 32)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest(rows, rows.where("vec_id % 20 = 0"), k=20, block=1000).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    queries = range(0, 3000, 20)
    best = {q: set(np.argsort(-exact[q])[:20].tolist()) for q in queries}
    assert len(found) == 20 * len(queries)
    assert np.mean([r.vec_id in best[r.query_id] for r in found]) >= 0.9
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 for r in found)


def test_ties_few_rows_and_unusable_vectors(spark):
    nan = float("nan")
    rows = spark.createDataFrame([(5, [1.0, 0.0], "", 0), (3, [1.0, 0.0], "", 0), (9, [1.0, 0.0], "", 0), (0, [2.0, 0.0], "", 0), (1, [-1.0, 0.0], "", 0), (2, None, "", 0), (4, [0.0, 0.0], "", 0),
                                  (6, [nan, 1.0], "", 0), (7, [None, 1.0], "", 0), (8, [], "", 0), (None, [9.0, 9.0], "", 0)], SCHEMA)
    found = nearest(rows, rows.where("vec_id in (0, 2, 4)"), k=3).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 9, 2.0)]
    assert nearest(rows, rows.where("vec_id = 0"), k=20).count() == 4
    assert nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_many_equal_vectors(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0, 3.0], "", 0) for i in range(500)], SCHEMA)
    found = nearest(rows, rows.where("vec_id = 40"), k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4]
