"""Jobs over the text tables of a data folder, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.licenses import scan_licences
from roadpulse.llm.near_duplicates import near_duplicate_groups
from roadpulse.llm.nearest import nearest_neighbours
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.quality_votes import quality_by_votes
from roadpulse.llm.repeated_passages import remove_repeated_passages
from roadpulse.llm.repeats import remove_repeats
from roadpulse.llm.source_mix import plan_mix
from roadpulse.llm.toxicity import SAMPLE_DOCUMENTS, fit_toxicity, score_toxicity
from roadpulse.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that are alike to 85 per cent or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document, or part of it, has."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_sentences", "n_removed", "removed", "n_removed_words")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without any string of 200 bytes that stands somewhere else too."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in training sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources by weight takes from it."""
    planned = plan_mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return planned.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def held_out_fifth() -> Column:
    """Whether a document belongs to the fifth of all that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def labelled_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of a sample of SAMPLE_DOCUMENTS toxicity labels: doc_id, text, toxic.

    The sample is drawn from the labels alone, so that only its own texts are moved.
    """
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity by a model that learns from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_toxicity(labelled_toxicity(docs, labels.where(~held_out_fifth())))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out_fifth().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, and whether the quality rules keep it."""
    judged = quality_by_votes(read_table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "quality", "kept")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its differences from the usual wording."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
