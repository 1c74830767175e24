"""Collocations against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from varloom.llm import collocations


def _expected(rows, threshold, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if len(key) > 2 and a >= threshold}
    out = {}
    for (lang, *words), a in frequent.items():
        n = len(words)
        if any(100 * b >= 80 * a and other == lang and any(longer[i : i + n] == words for i in range(len(longer) - n + 1)) for (other, *longer), b in frequent.items() if len(longer) > n):
            continue
        cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, n)]
        score, k = min(cuts)
        row = (-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]])
        out.setdefault(lang, []).append(row)
    return sorted((lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score) for lang, found in out.items() for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:most]))


def _rows():
    pick = random.Random(3)
    vocabulary = ["the", "The", "of", "é", "ß", "x\x0by", "New", "york", "city", "hall"] + [f"w{i}" for i in range(12)]
    texts = [None, "", " \t\n", "one", "new york city hall " * 400]
    for _ in range(150):
        texts.append("".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) + ("new York  city. " if pick.random() < 0.1 else "") for _ in range(60)))
    return [(pick.choice(["en", "en", "en", "fr", None, "und"]), text) for text in texts]


def test_collocations_equal_plain_counting(spark):
    rows = _rows()
    table = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clash")).withColumn("a", F.lit(1))
    found = sorted(tuple(r) for r in collocations.collocations(table, threshold=5, most=40).collect())
    assert found == _expected(rows, 5, 40)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    pick = np.random.default_rng(4)
    keys = np.concatenate([pick.integers(0, 60, 3000), pick.integers(100, 2**60, 20_000)]).astype(np.uint64)
    pick.shuffle(keys)
    summary = collocations.Summary(len(keys) // 30 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
    kept = set(summary.frequent(30).tolist())
    all_keys, counts = np.unique(keys, return_counts=True)
    assert set(all_keys[counts >= 30].tolist()) <= kept and len(kept) <= len(keys) // 30 + 1 and summary.error > 0
