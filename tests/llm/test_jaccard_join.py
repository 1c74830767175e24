"""The metric join against plain enumeration, on small texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from varloom.llm import jaccard_join


def _texts(seed: int, n: int) -> list[str | None]:
    """Made-up documents: edited copies at many distances, odd and repeated texts, and a very long one."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "x y z", " ".join(["again"] * 300), " ".join(pick.choices(vocabulary, k=8000))]
    for _ in range(n):
        words = pick.choices(vocabulary, k=pick.randint(5, 150))
        texts.append(" ".join(words))
        for _ in range(10):
            copy = list(words)
            for _ in range(pick.randint(0, 1 + len(words) // 25)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append("\n".join(copy[pick.randint(0, 2) :]))
    return texts + texts[:20]


def _expected(rows, words, percent):
    sets = []
    for _, text in rows:
        tokens = (text or "").lower().split()
        sets.append({tuple(tokens[j : j + words]) for j in range(max(1, len(tokens) - words + 1))} if tokens else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    least = {}
    for i, (number, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), number), number)
    return sorted((number, len(sets[i]), least[find(i)]) for i, (number, _) in enumerate(rows))


@pytest.mark.parametrize(("seed", "words", "percent", "block", "small"), [(1, 4, 85, 2048, 32), (2, 2, 80, 5, 4), (3, 1, 60, 7, 6)])
def test_components_equal_plain_enumeration(spark, monkeypatch, seed, words, percent, block, small):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "SMALL", small)
    pick = random.Random(seed)
    texts = _texts(seed, 25)
    rows = list(zip(pick.sample(range(10_000), len(texts)), texts, strict=True)) + [(20_000, "a b c d e f"), (20_000, texts[9])]
    table = spark.createDataFrame(rows, "doc_id int, text string").withColumn("n", F.lit("clash")).withColumn("node", F.lit(1))
    found = jaccard_join.similar_documents(table, words=words, percent=percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, words, percent)


def test_similar_sets_share_a_slice():
    pick = np.random.default_rng(5)
    for percent in (50, 80, 85, 95):
        for _ in range(300):
            size = int(pick.integers(2, 400))
            base = pick.integers(0, 2**63, size + size, dtype=np.uint64) * np.uint64(2)
            gone = int(pick.integers(0, size * (100 - percent) // 100 + 1))
            one, two = np.unique(base[:size]), np.unique(base[gone : size + int(pick.integers(0, gone + 1))])
            if 100 * len(np.intersect1d(one, two)) < percent * len(np.union1d(one, two)) or len(one) == len(two) == len(np.intersect1d(one, two)):
                continue
            keys, rows = jaccard_join._slice_keys(jaccard_join.ShingleSets(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)])), percent)
            assert np.intersect1d(keys[rows == 0], keys[rows == 1]).size


def test_no_documents_give_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_documents(table).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, None)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4)]


def test_a_task_sends_equal_sets_once(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    texts = spark.createDataFrame(list(enumerate([one, two, one, one.upper(), two, one])), "id long, text string").coalesce(1)
    everything = np.full((1, 16), 255, np.uint8)
    rows = jaccard_join._meeting(texts, 4, 85, everything).collect()
    assert len(rows) == 2 and len({(r.n, r.one, r.two) for r in rows}) == 2


def test_sets_travel_in_less_room_than_their_fingerprints(spark, tmp_path):
    pick = random.Random(6)
    texts = [" ".join(pick.choices(["the", "join", "of", "similar", "documents", "finds", "every", "pair"], k=600)) for _ in range(200)]
    everything = np.full((1, 16), 255, np.uint8)
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    jaccard_join._meeting(table, 4, 85, everything).drop("slices").write.parquet(str(tmp_path / "met"))
    shingles = sum(len({tuple(words[i : i + 4]) for i in range(597)}) for words in map(str.split, texts))
    assert sum(f.stat().st_size for f in (tmp_path / "met").glob("*.parquet")) < 0.7 * 8 * shingles
