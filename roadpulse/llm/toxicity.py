"""A toxicity score for texts from a factorization machine over hashed terms.

Besides a weight for each term the machine learns a short vector, and pairs of terms add
the product of their vectors. So an insult can count for more beside the name of a group
than either does alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roadpulse.llm.storage import map_arrow, stored
from roadpulse.llm.words import distinct, mixed, text_chunks

#: Term hashes, and bytes of the word beginnings that are terms of their own beside whole words.
BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)
#: Labelled documents that a model is fitted on at most, and terms that it keeps.
SAMPLE_DOCUMENTS = 12_000
TERMS = 384
_NOT_LETTERS = np.ones(256, bool)
_NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass(frozen=True)
class ToxicityModel:
    """Kept terms (sorted buckets), a weight and a vector for each, and the common intercept."""

    terms: np.ndarray
    linear: np.ndarray
    factors: np.ndarray
    intercept: float

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Probabilities for rows that mark with 1 which terms a text has."""
        sums = present @ self.factors
        pairs = 0.5 * (sums**2 - present @ self.factors**2).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.intercept + present @ self.linear + pairs, -50, 50)))


def term_buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of a text column: first row, distinct term buckets of each text, their bounds.

    Terms are runs of letters, A-Z as a-z, and the beginnings of these words.
    """
    for chunk in text_chunks(column):
        starts, ends = chunk.spans(_NOT_LETTERS)
        rows = chunk.per_row(starts)
        found = [chunk.hashes(starts, ends, lower=True)]
        for k, size in enumerate(BEGINNINGS, 1):
            found.append(mixed(chunk.hashes(starts, np.minimum(ends, starts + size), lower=True) + np.uint64(k)))
        buckets = np.stack(found, 1).ravel() % np.uint64(BUCKETS)
        yield chunk.first, *distinct(buckets, rows * len(found))


def _all_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, values, bounds in term_buckets(batch.column(1)):
            terms = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(terms)), terms], names=["toxic", "terms"])


def marks_of(kept: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row for each text with 1 at those of the sorted buckets `kept` that it has, else 0."""
    at = np.searchsorted(kept, values)
    found = (at < len(kept)) & (np.append(kept, -1)[at] == values)
    marks = np.zeros((len(bounds) - 1, len(kept)))
    marks[np.repeat(np.arange(len(marks)), np.diff(bounds))[found], at[found]] = 1
    return marks


def _marked(kept: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column(1)
            marks = marks_of(kept, terms.flatten().to_numpy(), np.concatenate(([0], np.cumsum(terms.value_lengths()))))
            bounds = pa.array((np.arange(len(marks) + 1) * len(kept)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.float64()), pa.ListArray.from_arrays(bounds, pa.array(marks.ravel()))], names=["label", "marks"]
            )

    return run


def fit_toxicity(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, terms: int = TERMS) -> ToxicityModel:
    """Learn from `labelled` (doc_id, text, toxic: 0 or 1), on at most `sample_documents` rows.

    The sample is the rows with the smallest hashes of doc_id. Of its terms, those are kept
    whose presence tells most about the label. Rows without a label are ignored. If the
    sample lacks one of the labels, the model gives every text the share of toxic rows, or
    one half without any rows.
    """
    # Python workers import this module, too, and live on; Spark ML would take 50 MB of each.
    from pyspark.ml.classification import FMClassifier
    from pyspark.ml.functions import array_to_vector

    rows = labelled.where("toxic IS NOT NULL").select(F.col("toxic").cast("int"), "text", "doc_id")
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents).select("toxic", "text")
    found = stored(map_arrow(sample.repartition(32), _all_terms, "toxic int, terms array<int>"), "terms")
    n, toxic = found.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, n):
        share = float(np.clip(toxic / n if n else 0.5, 1e-6, 1 - 1e-6))
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 1)), float(np.log(share / (1 - share))))
    # Chi-squared of presence against label; only terms seen in more than one text can tell anything.
    a, seen = F.sum("toxic"), F.count("*")
    expected = seen * F.lit(toxic / n)
    tells = (a - expected) ** 2 * n / (expected * F.lit(1 - toxic / n) * (n - seen + 1))
    by_term = found.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(tells.alias("tells"), seen.alias("seen"))
    best = by_term.where("seen > 1").orderBy(F.desc("tells"), "term").limit(terms)
    kept = np.array(sorted(r.term for r in best.select("term").collect()), np.int64)
    if not len(kept):
        kept = np.zeros(1, np.int64)
    marked = map_arrow(found, _marked(kept), "label double, marks array<double>")
    training = stored(marked.coalesce(8), "training").select("label", array_to_vector("marks").alias("features"))
    machine = FMClassifier(factorSize=4, maxIter=80, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=7).fit(training)
    return ToxicityModel(kept, machine.linear.toArray(), machine.factors.toArray(), machine.intercept)


def _scored(model: ToxicityModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for first, values, bounds in term_buckets(batch.column(batch.schema.get_field_index("text"))):
                present = marks_of(model.terms, values.astype(np.int64), bounds)
                scores[first : first + len(present)] = model.scores(present)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add to `docs` (text and any other columns) the column score, from 0 to 1, high for toxic texts.

    The whole text counts, and nothing else. Null and empty texts get the score of a text
    without any known term. An input column named score is replaced; all rows stay.
    """
    docs = docs.drop("score")
    return map_arrow(docs, _scored(model), StructType([*docs.schema.fields, StructField("score", DoubleType())]))
