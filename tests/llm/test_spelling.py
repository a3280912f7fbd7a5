"""Spelling variants against all pairs of words, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from roadpulse.llm.bloom import BloomFilter, build_filters
from roadpulse.llm.spelling import spelling_variants, word_counts

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(texts, times):
    counts = Counter(w for t in texts for w in WORD.findall((t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    out, forms = {}, {}
    for w, n in counts.items():
        others = sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v))
        if others and counts[others[0]] >= times * n:
            forms[w] = others[0]
        out[w] = [forms.get(w), None, n, len(others), counts.get(forms.get(w))]
    for w, row in out.items():
        row[1] = w
        while row[1] in forms:
            row[1] = forms[row[1]]
    return {w: tuple(row) for w, row in out.items()}


def test_variants_equal_all_pairs_of_words(spark):
    rng = random.Random(11)
    letters = "abé"  # few letters, so that many words are near
    words = ["".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(250)]
    words += ["x" * 60, "x" * 59 + "y", "x" * 61, "Ünnützlich", "ünnützlich", "café×÷ÿàaa", "aaaaaaaa", "aaaaaaa", "naïve2021tail"]
    texts = [" ".join(rng.choices(words, weights=[1 / (k % 40 + 1) ** 2 for k in range(len(words))], k=300)) for _ in range(20)]
    texts += ["x" * 60 + " " + "X" * 59 + "y", None, "", " \n", "x" * 5000, texts[3], texts[3], "wordily " * 90 + "wordilx " * 20 + "wardilx " * 3, "日本語 ünnützlich-Ünnützlich"]
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string").repartition(3)
    for times in (2, 10):
        expected = brute_force(texts, times)
        rows = spelling_variants(docs, times=times).collect()
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected and len(rows) == len(expected)
    assert any(row[1] not in (w, row[0]) for w, row in brute_force(texts, 2).items())  # forms of forms


def test_texts_without_words_give_no_variants(spark):
    for rows in ([], [(None,)], [("12 34",)]):
        docs = spark.createDataFrame(rows, "text string")
        assert word_counts(docs).count() == spelling_variants(docs).count() == 0


def test_filters_hold_all_their_values_and_few_others(spark):
    values = np.random.default_rng(1).integers(0, 1 << 64, 60_000, np.uint64)
    rows = [(k % 2, int(v)) for k, v in enumerate(values[:40_000].view(np.int64))]
    hashes = spark.createDataFrame(rows, "shard int, hash long")
    filters = build_filters(hashes, {0: 20_000, 1: 20_000}, 1 << 20)
    assert len(filters[0].holding(values[:40_000:2])) == len(filters[1].holding(values[1:40_000:2])) == 20_000
    assert len(filters[0].holding(values[40_000:])) < 40
    small = build_filters(hashes, {0: 20_000, 1: 20_000}, 2048)  # too small for the values
    assert small[0].blocks.nbytes <= 1024 and len(small[0].holding(values[:40_000:2])) == 20_000
    assert isinstance(small[1], BloomFilter)
