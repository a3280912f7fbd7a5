"""The text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.licenses import NOTICES, scan_licences
from roadpulse.llm.near_duplicates import near_duplicate_groups
from roadpulse.llm.nearest import nearest_neighbours
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.quality_votes import good_probabilities, quality_by_votes
from roadpulse.llm.repeated_passages import remove_repeated_passages
from roadpulse.llm.revisits import resolve_revisits
from roadpulse.llm.source_mix import mix_documents, plan_mix
from roadpulse.llm.token_totals import TokenTotals
from roadpulse.llm.toxicity import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, score string, removed int"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Invented texts with exact and near copies, repeats, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(400)]

    def text(n):
        words = [rng.choice(vocabulary) + ("." if rng.random() < 0.15 else "") for _ in range(n)]
        return "".join(w + rng.choice([" ", " ", " ", "\n", "\t "]) for w in words)

    out = [text(rng.randint(1, 200)) for _ in range(60)]
    base = text(150).split()
    for _ in range(25):  # near copies
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out.append(" ".join(words))
    out += [out[3], out[3].upper(), None, "", " \n ", "one", "One", "ö É 漢字 <|endoftext|> it's.", text(9000), out[5] + out[7]]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def words(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(docs, texts, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for t in texts:
        w = words((t or "").translate(lower))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, percent).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert max(Counter(group).values()) > 5


def test_repeated_passages_leave_one_copy(spark):
    passage = "Rain fell on the quiet harbour all night long. Boats knocked softly against the old wooden pier. Nobody came to look after them until the late grey morning."
    rows = [(1, f"First own words here. {passage} And an end."), (2, f"Quite another start.\n{passage}\nOther end."), (3, f"{passage} {passage}"), (4, "No repeats. Not one."), (5, None), (6, "")]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[4].text == rows[3][1] and got[5].text is None and got[6].text == ""
    assert got[2].text == "Quite another start.\nOther end." and got[2].removed == [1, 2, 3]
    assert got[3].text == "" and got[3].n_removed == got[3].n_sentences == 6


def test_repeated_passages_inside_sentences_go_whole(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=4)) for _ in range(3000)]

    def text(n):
        return [w + "." * (rng.random() < 0.05) for w in rng.choices(vocabulary, k=n)]

    source, loop = text(400), text(7)
    rows = [source]
    for n in (49, 50, 53, 53, 120, 200):
        at = rng.randrange(200)
        rows.append([*text(30), *source[at : at + n], *text(30)])
    rows += [text(20) + loop * 12, rows[3][20:90] + text(5)]
    seen, expected = set(), []
    for words_ in rows:  # sentences are longer than the corpus here, so that only the longer passages count
        gone = set()
        for k in range(len(words_) - 49):
            passage = tuple(words_[k : k + 50])
            gone |= set(range(k, k + 50)) if passage in seen else set()
            seen.add(passage)
        expected.append([w for i, w in enumerate(words_) if i not in gone])
    df = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_passages(df, run_words=10_000).collect()}
    assert [got[i].text.split() for i in range(len(rows))] == expected
    assert [got[i].n_removed_words for i in range(7)] == [0, 0, 50, 53, 53, 120, 200]

    passage = " ".join(source[:53])
    df = spark.createDataFrame([(1, passage), (2, f"It said {passage}\nNext line.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(df).collect()} == {1: passage, 2: "It said\nNext line."}


def test_packing_keeps_every_token_in_gapless_sequences(docs, texts, tokenizer):
    reference = Tokenizer.from_file(tokenizer)
    rows = pack_documents(docs, tokenizer, capacity=256).collect()
    ids = {i: b"" for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(ids[r.doc_id]) // 4 and r.length == len(r.ids) // 4
        ids[r.doc_id] += r.ids
    for i, t in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == [*reference.encode(t or "", add_special_tokens=False).ids, 1]
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256
    assert len(by_sequence) <= 1.05 * sum(by_sequence.values()) / 256 + 1


def test_mix_reaches_targets_and_repeats_alike(docs, texts):
    rows = plan_mix(docs).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == [(i, len(words(t))) for i, t in enumerate(texts)]
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(t <= 3 * sizes[s] + 1e-6 for s, t in targets.items())
    largest = {s: max(r["size"] for r in rows if r.source == s) for s in sizes}
    assert all(abs(taken[s] - t) <= largest[s] for s, t in targets.items())
    assert sorted(map(tuple, plan_mix(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, rows), key=str)
    mixed = mix_documents(docs)
    assert mixed.count() == sum(r.copies for r in rows) and mixed.columns == [*docs.columns, "copy"]


def test_quality_counts_equal_brute_force(docs, texts):
    got = {r.doc_id: r for r in quality_by_votes(docs).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        triples = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if triples[x] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r.kept and r.base_failed)


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(300, 24)).astype(np.float32)]
    vectors += [vectors[7]] * 40 + [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0 OR vec_id = 7"), k=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    matrix = np.array(vectors[:340], np.float64)
    for q in [7, *range(0, 340, 20)]:
        scores = (matrix * matrix[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(340), -scores)) if i != q][:10]
        assert [got[q][k + 1][0] for k in range(10)] == order
        assert [got[q][k + 1][1] for k in range(10)] == pytest.approx(scores[order])
    assert 340 not in got


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(1)
    plain = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(300)]

    def text(toxic):
        return " ".join(rng.choices(plain, k=60) + ["Blorp,"] * toxic)  # an invented insult

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(400, None, None), (401, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(df, fit_toxicity(df.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert len(scored) == 102 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 99
    assert score_toxicity(df, fit_toxicity(df.limit(0))).agg(F.max("score")).first()[0] == 0.5


def test_licences_are_told_apart_by_their_wording(spark):
    rows = [
        (1, "Some text.\nLicensed under CC BY-NC 4.0.\nMore."), (2, "licensed under  the Apache license, version 2.0"), (3, "Licensed under CC BY-NC 3.0."),
        (4, "This work is licensed under the GNU General Public License, version 2."), (5, "A driving licence is needed."), (6, None), (7, ""),
    ]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in got) == [(1, 1, "CC-BY-NC-4.0"), (2, 0, "Apache-2.0"), (4, 0, "GPL-2.0")]


def test_licence_notices_over_several_lines(spark):
    mit = '''Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:'''
    narrow = mit.replace(" ", "\n# ")
    rows = [(1, f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{mit}"), (2, narrow), (3, f"{mit}\n\n{mit}\nLicensed under CC BY 4.0.\nLicensed under CC BY 4.0.")]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in got) == [(1, 4, "MIT"), (2, 0, "MIT"), (3, 0, "MIT"), (3, 7, "MIT"), (3, 13, "CC-BY-4.0"), (3, 14, "CC-BY-4.0")]
    assert next(r.block for r in got if r.doc_id == 1) == mit


def test_every_known_notice_is_found_under_its_own_name(spark):
    known = [(name, text) for name, texts in NOTICES.items() for text in texts]
    df = spark.createDataFrame([(n, f"Some words.\n{text}\nOther words follow.") for n, (_, text) in enumerate(known)], "doc_id long, text string")
    assert sorted((r.doc_id, r.licence) for r in scan_licences(df).collect()) == [(n, name) for n, (name, _) in enumerate(known)]


def test_bsd_licence_is_named_after_its_clauses(spark):
    two = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice."""
    three = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission."""
    df = spark.createDataFrame([(1, two), (2, f"{two}\n{three}")], "doc_id long, text string")
    assert sorted((r.doc_id, r.licence) for r in scan_licences(df).collect()) == [(1, "BSD"), (2, "BSD"), (2, "BSD-3-Clause")]


def test_notices_in_a_very_long_text_full_of_their_words(spark):
    words = "license copyright permission to use the software is granted and redistribute under terms of this version free".split()
    filler = " ".join(random.Random(1).choices(words, k=100_000))
    text = "\n".join([filler, "Released under the MIT License.", filler, "SPDX-License-Identifier: ISC"])
    df = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert sorted((r.line, r.licence) for r in scan_licences(df).collect()) == [(1, "MIT"), (1, "MIT"), (3, "ISC"), (3, "ISC")]


def test_gpl_headers_are_told_apart_by_version(spark):
    header = '''/* This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version {}
 * of the License, or (at your option) any later version. */'''
    df = spark.createDataFrame([(n, header.format(n)) for n in (1, 2, 3)], "doc_id long, text string")
    assert sorted((r.doc_id, r.licence) for r in scan_licences(df).collect()) == [(2, "GPL-2.0"), (3, "GPL-3.0")]


def test_short_licence_notice_in_a_long_line(spark):
    before = "This program is free to watch, and you can redistribute it under the terms of the station, as published by the society in the spring programme."
    after = "Ask at the desk for either version of the leaflet, or at any later date by letter, and the staff will gladly send you one at no cost."
    df = spark.createDataFrame([(1, f"{before} Released under the MIT License. {after}")], "doc_id long, text string")
    assert [(r.doc_id, r.line, r.licence) for r in scan_licences(df).collect()] == [(1, 0, "MIT")]


def test_revisits_take_the_latest_earlier_response(spark):
    def record(name, kind, uri, day, tag=None, body=None, **more):
        headers = [(k, v) for k, v in {"ETag": tag, "Content-Length": str(day), **more}.items() if v]
        return (name, kind, uri, dt.datetime(2024, 1, day) if day else None, 200 if kind == "response" else 304, headers, body)

    rows = [
        record("a", "response", "http://www.Site.org:80/x/?b=2&a=1", 1, '"1"', "old"), record("b", "response", "https://site.org/x?a=1&b=2", 5, '"2"', "new", Age="9"),
        record("c", "revisit", "site.org/x?a=1&b=2&utm_source=f#top", 3, 'W/"1"', Age="3"), record("d", "revisit", "http://site.org/x?b=2&a=1", 9, '"2"', Age="4"),
        record("e", "revisit", "http://site.org/x?a=1&b=2", 9, '"1"'), record("f", "revisit", "http://site.org/x?a=1&b=2", 1, '"1"'), record("g", "revisit", None, 0),
    ]
    schema = "record_id string, warc_type string, target_uri string, warc_date timestamp, http_status int, http_headers array<struct<name:string,value:string>>, payload string"
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.outcome, r.original_id, r.payload) for k, r in got.items()} == {
        "c": ("resolved", "a", "old"), "d": ("resolved", "b", "new"), "e": ("changed", "b", None), "f": ("no_original", None, None), "g": ("no_original", None, None),
    }
    assert {h.name: h.value for h in got["d"].http_headers} == {"ETag": '"2"', "Content-Length": "5", "Age": "4"}


def test_token_totals_count_each_batch_once(spark, tokenizer, tmp_path):
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    schema = "sign int, source string, lang string, text string"
    assert totals.read().count() == 0
    first = spark.createDataFrame([(1, "a", "en", "one two"), (1, "a", "en", "three"), (1, None, None, None)], schema)
    second = spark.createDataFrame([(-1, "a", "en", "one two"), (1, "a", "en", "one"), (-1, None, None, None)], schema)
    assert [totals.apply(b, c, tokenizer) for b, c in (("1", first), ("2", second), ("2", second))] == [True, True, False]
    assert [tuple(r) for r in totals.read().collect()] == [("a", "en", "word_bpe_49k", 2, 2)]


def test_empty_tables_give_no_rows(spark, tokenizer):
    empty = spark.createDataFrame([], DOCS)
    for result in (
        near_duplicate_groups(empty), remove_repeated_passages(empty), pack_documents(empty, tokenizer), plan_mix(empty), quality_by_votes(empty), scan_licences(empty),
        nearest_neighbours(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
    ):
        assert result.count() == 0


def test_a_source_without_words_is_not_taken(spark):
    rows = [(1, "one two three", "a"), (2, None, "b"), (3, " \n", "b"), (4, "four five", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in plan_mix(docs).collect()}
    assert {k: (r.target, r.copies) for k, r in got.items() if k in (2, 3)} == {2: (0.0, 0), 3: (0.0, 0)}
    assert sum({r.source: r.target for r in got.values()}.values()) == pytest.approx(5)
    silent = plan_mix(docs.where("source = 'b'")).collect()
    assert sorted(r.doc_id for r in silent) == [2, 3] and not any(r.copies for r in silent)


def test_other_columns_pass_through_under_any_name(spark, docs, texts):
    names = ["cut", "rate", "copies", "cuts", "draw", "row", "mark", "page url", "content-type", "size", "target"]
    wide = docs.select("doc_id", "text", "source", *(F.lit(k).alias(n) for k, n in enumerate(names)), F.lit(1).alias("toxic"))
    wide = wide.unionByName(wide.where("doc_id < 5"))  # repeated rows
    kept = [n for n in names if n not in ("size", "target", "copies")]  # these are results of the mix
    model = fit_toxicity(wide)
    for result in (plan_mix(wide), mix_documents(wide), remove_repeated_passages(wide), score_toxicity(wide, model)):
        rows = result.select(*(F.col(f"`{n}`") for n in kept)).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(names.index(n) for n in kept)]
    assert remove_repeated_passages(wide).count() == plan_mix(wide).count() == len(texts) + 5


def test_an_objection_counts_by_how_telling_it_is():
    # The first rule objects to texts at random; the others object together, or all praise.
    rng = np.random.default_rng(5)
    bad = rng.random(4000) < 0.1
    rows = np.column_stack([np.where(rng.random(4000) < 0.25, 2, 1), *(np.where(bad & (rng.random(4000) < 0.8), 2, 1) for _ in range(3))])
    patterns, counts = np.unique(rows, axis=0, return_counts=True)
    quality = {tuple(p): q for p, q in zip(patterns.tolist(), good_probabilities(patterns, counts))}
    assert quality[2, 1, 1, 1] > 0.9 and quality[1, 1, 1, 1] > 0.9 and quality[1, 2, 2, 1] < 0.1

    def plain(share=0.8):  # the same estimate, text by text
        start = [0, 0.998, 0.002], [0, 0.7, 0.3]  # by vote
        chance = [{r: c for r in range(4)} for c in start]
        for _ in range(100):
            out, seen = {}, [{r: [2 * x for x in c] for r in range(4)} for c in start]
            for pattern, n in zip(patterns.tolist(), counts.tolist()):
                good, poor = share, 1 - share
                for r, v in enumerate(pattern):
                    good, poor = good * chance[0][r][v], poor * chance[1][r][v]
                out[tuple(pattern)] = p = good / (good + poor)
                for r, v in enumerate(pattern):
                    seen[0][r][v] += n * p
                    seen[1][r][v] += n * (1 - p)
            chance = [{r: [x / sum(c[r]) for x in c[r]] for r in range(4)} for c in seen]
        return out

    assert plain() == pytest.approx(quality)


def test_long_vectors_have_exact_neighbours(spark):
    rng = np.random.default_rng(9)
    vectors = rng.choice([-1.0, 1.0], size=(120, 4096))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(df, df.where("vec_id < 10"), k=5).collect()}
    for q in range(10):
        order = [i for i in np.lexsort((np.arange(120), -(vectors @ vectors[q]))) if i != q][:5]
        assert [got[q, k] for k in range(1, 6)] == order
