"""Near duplicates and repeated passages against plain enumeration, on small texts made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from varloom.llm import components, near_dedup, substring_dedup


def _texts(seed: int) -> list[tuple[int, str | None]]:
    """Made-up documents: copies, chains of edited copies, shared passages, empty, null and very long texts."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = pick.choices(vocabulary, k=70)
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", " ".join(["again"] * 300)]
    for _ in range(8):
        words = pick.choices(vocabulary, k=pick.randint(40, 160))
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
            texts.append("\n".join(words))
        texts.append(" ".join(words[:20] + passage + words[20:]))
    texts.append("é " * 3 + " ".join(pick.choices(vocabulary, k=6000) + passage))
    return list(enumerate(texts * 2))


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _near(rows: list[tuple[int, str | None]], n: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = _words(text and text.lower())
        sets[i] = {tuple(words[j : j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_equal_the_threshold_graph(spark):
    rows = _texts(1)
    table = spark.createDataFrame(rows, "doc_id int, text string").withColumn("n", F.lit("clash")).withColumn("signature", F.lit(1))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(table, words=4).collect()}
    assert found == _near(rows, 4)


def test_blocks_of_a_bucket_find_links_between_them(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    rows = _texts(2)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=5).collect()}
    assert found == {i: root for i, (_, root) in _near(rows, 5).items()}


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (5, 4), (4, 5)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 130), 100), 4: 4, 5: 4}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _kept(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    for i, text in rows:
        words = _words(text)
        for j in range(len(words) - size + 1):
            window = tuple(words[j : j + size])
            first[window] = min(first.get(window, i), i)
    out = {}
    for i, text in rows:
        words = _words(text)
        gone = {k for j in range(len(words) - size + 1) if first[tuple(words[j : j + size])] < i for k in range(j, j + size)}
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_repeats_are_cut_where_an_earlier_document_has_them(spark, monkeypatch):
    rows = _texts(3)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash")).withColumn("id", F.lit(1))
    for share in (substring_dedup.ANCHOR_SHARE, 2):
        monkeypatch.setattr(substring_dedup, "ANCHOR_SHARE", share)
        done = substring_dedup.remove_repeats(table)
        assert done.columns == ["doc_id", "text", "digest", "id", "n_words", "n_removed"]
        assert {r.doc_id: (r.n_words, r.n_removed, " ".join(_words(r.text))) for r in done.collect()} == _kept(rows, 50)


def test_spans_grow_with_the_documents_not_with_their_branches(spark, monkeypatch):
    pick = random.Random(4)
    base, line = [f"w{i}" for i in range(220)], [f"again{i}" for i in range(7)]
    # Made-up near copies that all branch off elsewhere, and texts that repeat two words or a line, some for barely a window.
    texts = [base[: i * 3] + [f"own{i}"] + base[i * 3 + 1 :] for i in range(1, 70)]
    texts += [(line * 30)[i : i + length] for i, length in enumerate([50, 53, 51, 120, 180, 64, 200])]
    texts += [[f"start{i}"] + ["of", "the"] * pick.randint(25, 150) + base[i : i + 60] for i in range(40)]
    rows = list(enumerate(" ".join(words) for words in texts))
    made, span_words = [], substring_dedup._span_words

    def counted(spans):
        made.append(span_words(spans).count())
        return span_words(spans)

    monkeypatch.setattr(substring_dedup, "_span_words", counted)
    done = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join(_words(r.text))) for r in done} == _kept(rows, 50)
    assert made[0] < 8 * len(rows)


def test_texts_that_lose_nothing_stay_where_they_are_read(spark):
    pick = random.Random(6)
    passage = [f"shared{i}" for i in range(60)]
    # Made-up texts; the last two share a passage.
    texts = [pick.choices([f"w{i}" for i in range(400)], k=80) + passage * (i > 57) for i in range(60)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), "doc_id long, text string")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Tables too large for Spark to broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        done = substring_dedup.remove_repeats(table).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join(_words(r.text))) for r in done} == _kept(rows, 50)
    places = {r.doc_id // 20: r.task for r in done if not r.n_removed}
    assert len(set(places.values())) == 3
    assert all(r.task == places[r.doc_id // 20] for r in done if not r.n_removed)


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
