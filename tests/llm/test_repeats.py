"""Repeated strings of bytes against all pairs of windows, on texts made up for these tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from roadpulse.llm.repeats import interval_tree, remove_repeats, repeat_groups

LEAST = 80


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)

    def text(n):
        return "".join(rng.choices("abc é漢\n", k=n))

    shared = [text(n) for n in (60, 75, 90, 150, 400, 700)]
    out = [text(rng.randint(0, 200)) + rng.choice(shared) + text(rng.randint(0, 200)) for _ in range(60)]
    near = list(text(500))
    for _ in range(20):
        near[rng.randrange(500)] = "x"
        out.append("".join(near))
    out += [shared[4]] * 5 + [None, "", "x" * 79, "y" * 80, "z" * 81, "ab" * 300, out[0] + out[1], text(30_000) + shared[5], "\0" * 100, "\0" * 90 + "a" * 90, "a" * 100]
    return out


def windows(texts):
    found = defaultdict(list)
    for k, t in enumerate(texts):
        data = (t or "").encode()
        for at in range(len(data) - LEAST + 1):
            found[data[at : at + LEAST]].append((k, at))
    return {w: places for w, places in found.items() if len(places) > 1}


@pytest.mark.parametrize("most_copies", [1_000_000, 3])
def test_all_copies_of_repeats_go(spark, texts, most_copies):
    docs = spark.createDataFrame([(k, t, "other", 1) for k, t in enumerate(texts)], "doc_id long, text string, kept string, mark int").repartition(4)
    gone = defaultdict(set)
    for places in windows(texts).values():
        for k, at in places:
            gone[k].update(range(at, at + LEAST))
    rows = remove_repeats(docs, LEAST, most_copies).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        data, own = (texts[r.doc_id] or "").encode(), gone[r.doc_id]
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(data), len(own), bytes(b for k, b in enumerate(data) if k not in own))
        assert [k for s in r.removed for k in range(s.first, s.end)] == sorted(own)
        assert len(r.removed) == sum(k - 1 not in own for k in own)


def test_groups_have_all_places_of_maximal_repeats(spark, texts):
    data = [(t or "").encode() for t in texts]
    groups = defaultdict(set)
    for r in repeat_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), LEAST).collect():
        groups[r.repeat, r.length].add((r.doc_id, r.start))
    covered = defaultdict(set)
    expected = windows(texts)
    for (_, length), places in groups.items():
        k, at = min(places)
        copy = data[k][at : at + length]
        assert len(copy) == length >= LEAST
        assert places == {(j, b) for j, b in expected[copy[:LEAST]] if data[j][b : b + length] == copy}
        for k, at in places:
            covered[k].update(range(at, at + length))
    assert covered == {k: {b for places in expected.values() for j, at in places if j == k for b in range(at, at + LEAST)} for k in covered}


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "r" * 300), (1, "r" * 300), (None, None), (None, "only once, and short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()) == {(1, 300): 2, (None, 0): 2}
    assert remove_repeats(docs.limit(0)).count() == repeat_groups(docs.limit(0)).count() == 0


def test_interval_tree_equals_all_pairs():
    rng = random.Random(7)
    for _ in range(200):
        prefixes = [rng.randrange(6) for _ in range(rng.randrange(12))]
        expected = set()
        for a in range(len(prefixes)):
            for b in range(a, len(prefixes)):
                shared = min(prefixes[a : b + 1])
                if shared >= 2 and (a == 0 or prefixes[a - 1] < shared) and (b + 1 == len(prefixes) or prefixes[b + 1] < shared):
                    expected.add((a, b + 1, shared))
        got = list(interval_tree(prefixes, 2))
        assert set(got) == expected and len(got) == len(expected)
