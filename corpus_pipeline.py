"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, in
their own columns; the last returns the pieces of the packed sequences. `run` writes what
each stage returns to the shared checkpoint folder and reads it back for the next, so a
stage that fails can be run again without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.jobs import labelled_toxicity
from roadpulse.llm.near_duplicates import near_duplicate_groups
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.repeated_passages import remove_repeated_passages
from roadpulse.llm.source_mix import mix_documents
from roadpulse.llm.storage import stored
from roadpulse.llm.toxicity import fit_toxicity, score_toxicity
from roadpulse.sources.tables import read_table

#: Columns that the stages work on.
OWN = ["doc_id", "text", "source"]


def sealed(docs: DataFrame) -> DataFrame:
    """doc_id, text, source, and all other columns in one, so that a stage's own names can't meet theirs."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in OWN]
    return docs.select(*OWN, F.struct(F.lit(0).alias("sealed"), *others).alias("others"))


def opened(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs` again, from `sealed` ones, but for those that are `changed`."""
    return rows.select(*(changed.get(c, F.col(c) if c in OWN else F.col("others").getField(c)).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a model of the toxicity labels scores below one half."""
    model = fit_toxicity(labelled_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return opened(score_toxicity(sealed(docs), model).where("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near duplicates."""
    groups = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes.

    A column n_chars, if there is one, gets the new length.
    """
    cut = remove_repeated_passages(sealed(docs)).where("n_removed = 0 OR n_removed < n_sentences")
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return opened(cut, docs, **length)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to its share of the mix."""
    return opened(mix_documents(sealed(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
