"""Vector searches against brute force, with repeated, odd and too few vectors."""

import math

import numpy as np

from varloom.llm import bitsliced, nearest


def _vectors(spark, n=400):
    made = np.random.default_rng(4).standard_normal((n, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    rows += [(n + i, rows[3][1]) for i in range(40)]
    odd = [(9000, None), (9001, [math.nan] * 16), (9002, [math.inf] + [0.0] * 15), (9003, [None] + [1.0] * 15), (9004, []), (None, rows[0][1])]
    return rows, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").selectExpr("*", "'clash' as side", "2 as id")


def _best(rows, query, k, scored):
    return sorted((-scored(query[1], v), i) for i, v in rows if i != query[0])[:k]


def test_nearest_neighbours_reach_the_wanted_recall(spark):
    rows, table = _vectors(spark)
    found = nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    got = {(r.query_id, r.vec_id): r.score for r in found}
    wanted = {(q[0], i): -s for q in rows if q[0] % 20 == 0 for s, i in _best(rows, q, 10, np.dot)}
    assert len(got) == len(wanted)
    assert len(got.keys() & wanted.keys()) >= 0.9 * len(wanted)
    assert all(math.isclose(got[key], wanted[key], rel_tol=1e-12) for key in got.keys() & wanted.keys())


def test_bit_sliced_search_is_exact(spark):
    rows, table = _vectors(spark)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    found = bitsliced.top_matches(table, table.where("vec_id % 50 = 0")).collect()
    wanted = {(q[0], rank): (i, -s) for q in whole if q[0] % 50 == 0 for rank, (s, i) in enumerate(_best(whole, q, 5, lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))), 1)}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == wanted


def test_several_blocks_and_repeated_rows(spark, monkeypatch):
    rows, table = _vectors(spark, 1000)
    monkeypatch.setattr(nearest, "CANDIDATES", 100)
    monkeypatch.setattr(bitsliced, "ROWS", 100)
    twice = table.unionByName(table)
    found = nearest.nearest_neighbours(twice, twice.where("vec_id % 20 = 0"), k=10).collect()
    got = {(r.query_id, r.vec_id) for r in found}
    wanted = {(q[0], i) for q in rows if q[0] % 20 == 0 for _, i in _best(rows, q, 10, np.dot)}
    assert len(found) == len(got) == len(wanted)
    assert len(got & wanted) >= 0.9 * len(wanted)
    once, again = (sorted(bitsliced.top_matches(t, t.where("vec_id % 50 = 0")).collect()) for t in (table, twice))
    assert once == again
    monkeypatch.undo()
    assert once == sorted(bitsliced.top_matches(table, table.where("vec_id % 50 = 0")).collect())


def test_few_or_no_vectors(spark):
    _, table = _vectors(spark)
    for search in (nearest.nearest_neighbours, bitsliced.top_matches):
        assert search(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2
        assert search(table.limit(0), table.limit(0)).count() == 0
