"""The stages of the corpus pipeline on small documents made up for the test, with columns named like the stages' own."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def _documents(spark):
    pick = random.Random(6)
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = [" ".join(f"w{pick.randrange(5000)}" for _ in range(80)) for _ in range(6)]
    # A made-up key, not a real credential.
    texts += [texts[0], texts[1] + " " + passage, passage + " " + texts[2][:200], "the password = abcdef123456 opens it", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clashing = {c: F.concat(F.lit("own "), "doc_id") for c in ("score", "n_words", "n_removed", "secrets", "base_secrets", "kept", "id", "digest", "document")}
    return texts, passage, table.withColumn("n_chars", F.length("text")).withColumns(clashing)


def test_stages_change_texts_and_leave_other_columns(spark):
    texts, passage, docs = _documents(spark)

    def checked(stage):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        rows = {r.doc_id: r for r in out.collect()}
        for i, row in rows.items():
            assert {row[c] for c in docs.columns if c not in ("doc_id", "text", "n_chars")} == {f"own {i}"}
            assert row.n_chars == (None if row.text is None else len(row.text))
        return {i: row.text for i, row in rows.items()}

    given = dict(enumerate(texts))
    assert checked(corpus_pipeline.distinct_documents) == {i: text for i, text in given.items() if i != 6}
    without = {6: "", 7: passage, 8: texts[8].removeprefix(passage + " ")}
    assert checked(corpus_pipeline.without_repeats) == {**given, **without}
    assert checked(corpus_pipeline.without_secrets) == {**given, 9: "the [SECRET] opens it"}
