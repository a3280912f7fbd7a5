"""The stages of the corpus pipeline, on documents made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, score string, cuts int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(2000)]
    rows = []
    for k in range(300):
        text = " ".join(rng.choices(words, k=80) + ["Blorp!"] * (k % 5 == 0))  # an invented insult
        rows.append((k, text, "en", f"s{k % 3}", "own", 7))
    passage = " ".join(rng.choices(words, k=60))
    rows += [(300 + k, f"{rows[k + 1][1]} {word}", "en", "s0", "own", 7) for k, word in enumerate(words[:3])]  # near copies
    rows += [(310 + k, f"{' '.join(rng.choices(words, k=50))} {passage}", None, None, "own", 7) for k in range(2)]
    rows += [(320, None, None, "empty", "own", 7), (321, "", None, "s1", None, None), rows[1]]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_the_columns_and_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = pipeline.drop_toxic(spark, docs, tables).cache()
    left = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns and len(left & set(range(0, 300, 5))) < 5 and len(left - set(range(0, 300, 5))) > 235
    single = pipeline.drop_near_duplicates(spark, docs, tables)
    assert single.columns == docs.columns and {r.doc_id for r in single.collect()} == {r.doc_id for r in docs.collect()} - {300, 301, 302}
    cut = pipeline.drop_repeated_passages(spark, docs, tables)
    by_id = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and len(by_id[311].text.split()) == 50 and len(by_id[310].text.split()) == 110 and by_id[310].cuts == 7
    mixed = pipeline.mix_sources(spark, docs, tables)
    assert mixed.columns == docs.columns and {r.source for r in mixed.select("source").distinct().collect()} == {"s0", "s1", "s2", None}
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tables).count() == 0
