"""Token totals that are kept up to date from batches of document changes."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.packing import word_tokens
from roadpulse.llm.storage import map_arrow
from roadpulse.llm.words import text_chunks

KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def _token_counts(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(path)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for chunk in text_chunks(batch.column(at)):
                counts = np.diff(tokens(chunk)[1])
                own = [c.slice(chunk.first, chunk.rows) for c in batch.columns[:at]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(counts, pa.int64())], names=["sign", "source", "lang", "tokens"])

    return run


class TokenTotals:
    """Documents and tokens by source, language and tokenizer, in a folder of signed sums.

    Each batch of changes adds one small table of sums to the folder, so an update costs as
    much as its batch, whatever was counted before. The table is written beside the others
    and then renamed to its batch's name. A batch thus counts in full or not at all, and
    once only, however often it is delivered.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def apply(self, batch: str, changes: DataFrame, tokenizer: str) -> bool:
        """Add the changes of a batch; False if the batch was counted before.

        `changes` has sign, source, lang and text: sign 1 for an added text and -1 for a
        removed one. A revised document gives both, its old text with -1 and the new one
        with 1. Rows without a sign are ignored; null texts have no tokens, and null sources
        and languages are groups of their own. `tokenizer` is the path of a tokenizer that
        drops white space; its file's name tells tokenizer versions apart.
        """
        if not re.fullmatch(r"[\w.-]+", batch) or batch.startswith((".", "_")):
            raise ValueError(f"{batch!r} can't name a folder")
        done = self._path(f"{self.folder}/batch={batch}")
        if self._files.exists(done):
            return False
        texts = changes.where("sign IS NOT NULL").select(F.col("sign").cast("int"), "source", "lang", "text")
        counted = map_arrow(texts, _token_counts(tokenizer), "sign int, source string, lang string, tokens long")
        version = F.lit(os.path.splitext(os.path.basename(tokenizer))[0]).alias("tokenizer")
        sums = counted.groupBy("source", "lang", version).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        attempt = f"{self.folder}/_attempt-{uuid.uuid4().hex}"
        sums.write.parquet(attempt)
        self._files.mkdirs(self._path(self.folder))
        renamed = self._files.rename(self._path(attempt), done)
        if not renamed and not self._files.exists(done):
            raise OSError(f"{attempt} can't be renamed to {done}")
        return renamed

    def read(self) -> DataFrame:
        """The current totals: source, lang, tokenizer, documents, tokens. Groups that have become empty are left out."""
        if not self._files.exists(self._path(self.folder)):
            return self.spark.createDataFrame([], _TOTALS)
        sums = self.spark.read.schema(_TOTALS + ", batch string").parquet(self.folder)
        totals = sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents != 0 OR tokens != 0")
