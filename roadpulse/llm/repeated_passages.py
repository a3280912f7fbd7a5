"""Removal of passages that repeat within and across documents.

Runs of consecutive sentences are hashed at every position and matched over the whole
corpus, and so are longer passages at every word, wherever sentences begin. Where one was
seen before, its words are taken out; the first copy stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from roadpulse.llm.bloom import build_filters
from roadpulse.llm.source_mix import word_count
from roadpulse.llm.storage import map_arrow, stored
from roadpulse.llm.words import TextChunk, hashed_spans, running_sums, text_chunks

#: Words that a run of sentences has at least. Shorter repeats are common phrases, not copies.
RUN_WORDS = 25
#: Words from which a repeat counts as a copy even if it begins or ends inside a sentence.
PASSAGE_WORDS = 50
#: Bytes of the filter of runs and landmarks that occur twice, enough for 40 million of them.
FILTER_BYTES = 128 << 20
#: Copies of whole texts of which the list is sent to all executors (8 bytes each) rather than joined.
BROADCAST_ROWS = 1_000_000
_NEW_COLUMNS = ["n_sentences", "n_removed", "removed", "n_removed_words"]


def sentences(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends, first words of sentences, and where each text's sentences begin.

    A sentence ends with a word whose last character is one of .!? or with its line.
    """
    starts, ends = chunk.words()
    rows = chunk.per_row(starts)
    lines = np.concatenate(([0], np.cumsum(chunk.data == 10)))
    first = np.zeros(len(starts), bool)
    first[1:] = np.isin(chunk.data[ends[:-1] - 1], np.frombuffer(b".!?", np.uint8)) | (lines[starts[1:]] > lines[ends[:-1]])
    first[rows[:-1][rows[:-1] < rows[1:]]] = True
    firsts = np.flatnonzero(first)
    return starts, ends, firsts, np.searchsorted(firsts, rows)


def sentence_runs(firsts: np.ndarray, rows: np.ndarray, n_words: int, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence of every shortest run with `run_words` words that starts, or ends, at a sentence."""
    bounds = np.append(firsts, n_words)
    n = len(firsts)
    at = np.arange(n)
    row = np.searchsorted(rows, at, "right") - 1
    last = np.searchsorted(bounds, bounds[:-1] + run_words) - 1
    forward = last < rows[row + 1]
    start = np.searchsorted(bounds, bounds[1:] - run_words, "right") - 1
    backward = (start >= rows[row]) & (bounds[1:] >= run_words)
    runs = np.concatenate((at[forward] * n + last[forward], start[backward] * n + at[backward]))
    runs = np.unique(runs)
    return runs // max(n, 1), runs % max(n, 1)


def passages(sums: np.ndarray, per_row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of `size` words inside one text, and the first word of its landmark.

    The landmark is the run of half as many words in it that hashes lowest, the first of
    equals. Equal passages have equal landmarks, and neighbouring ones mostly share theirs.
    """
    half, n = size // 2, int(per_row[-1])
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - half + 1)
    marks = hashed_spans(sums, at, at + half)
    width, low = 1, at
    while width < size - half + 1:
        step = min(width, size - half + 1 - width)
        low = np.where(marks[low[:-step]] <= marks[low[step:]], low[:-step], low[step:])
        width += step
    row = np.repeat(np.arange(len(per_row) - 1), np.diff(per_row))
    firsts = np.flatnonzero(row[: n - size + 1] == row[size - 1 :])
    return firsts, low[firsts]


def _landmarks(sums: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of landmarks, other than those of sentences with the same words."""
    return ~hashed_spans(sums, at, at + size // 2)


def _marked(marks: np.ndarray, ids: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(marks.view(np.int64)), pa.array(ids), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, names=["mark", "doc_id", "first", "end"])


def _known(marks: np.ndarray, repeated) -> np.ndarray:
    """The places of the marks that the broadcast filter seems to hold, or of all without one."""
    return repeated.value.holding(marks) if repeated else np.arange(len(marks))


def _runs(run_words: int, passage_words: int, repeated=None):
    """Runs of sentences by their words, and landmarks, whose end is 0; with a filter, only the runs that it holds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                starts, ends, firsts, rows = sentences(chunk)
                per_row = chunk.per_row(starts)
                a, b = sentence_runs(firsts, rows, len(starts), run_words)
                sums = running_sums(chunk.hashes(starts, ends, lower=True))
                first, end = firsts[a], np.append(firsts, len(starts))[b + 1]
                marks = hashed_spans(sums, first, end)
                some = _known(marks, repeated)
                first, end, row = first[some], end[some], np.searchsorted(rows, a[some], "right") - 1
                yield _marked(marks[some], ids[chunk.first + row], first - per_row[row], end - per_row[row])
                if repeated:
                    continue
                at = np.unique(passages(sums, per_row, passage_words)[1])
                row = np.searchsorted(per_row, at, "right") - 1
                yield _marked(_landmarks(sums, at, passage_words), ids[chunk.first + row], at - per_row[row], np.zeros(len(at)))

    return run


def _passages(passage_words: int, repeated):
    """The passages of each text whose landmark the broadcast filter holds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                starts, ends = chunk.words()
                per_row = chunk.per_row(starts)
                sums = running_sums(chunk.hashes(starts, ends, lower=True))
                first, low = passages(sums, per_row, passage_words)
                first = first[_known(_landmarks(sums, low, passage_words), repeated)]
                row = np.searchsorted(per_row, first, "right") - 1
                at = first - per_row[row]
                yield _marked(hashed_spans(sums, first, first + passage_words), ids[chunk.first + row], at, at + passage_words)

    return run


def without(text: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> str:
    """`text` without the words that are gone, and without the white space after them.

    Where the last words of a line go and others stay, the line keeps its end.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).tolist()
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        cut, to = int(starts[a]) if a else 0, int(starts[b]) if b < len(starts) else len(text)
        if a and b < len(starts) and b"\n" in text[ends[b - 1] : to] and b"\n" not in text[ends[a - 1] : cut]:
            cut, to = int(ends[a - 1]), int(ends[b - 1])
        kept.append(text[at:cut])
        at = to
    return b"".join([*kept, text[at:]]).decode()


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        cuts = batch.column(batch.num_columns - 1)
        texts, counts, gone_lists, gone_words = batch.column(at).to_pylist(), [], [], []
        for chunk in text_chunks(batch.column(at)):
            starts, ends, firsts, rows = sentences(chunk)
            per_row = chunk.per_row(starts)
            for k in range(chunk.rows):
                counts.append(int(rows[k + 1] - rows[k]))
                gone_lists.append([])
                gone_words.append(0)
                found = cuts[chunk.first + k].values
                a, b = int(per_row[k]), int(per_row[k + 1])
                if found is None or a == b:
                    continue
                first, end = np.divmod(found.to_numpy(), 1 << 32)
                end = np.minimum(end, b - a)
                change = np.bincount(first, minlength=b - a + 1) - np.bincount(end, minlength=b - a + 1)
                gone = np.cumsum(change)[: b - a] > 0
                low, high = int(chunk.bounds[k]), int(chunk.bounds[k + 1])
                texts[chunk.first + k] = without(chunk.data[low:high].tobytes(), starts[a:b] - low, ends[a:b] - low, gone)
                gone_lists[-1] = np.flatnonzero(np.logical_and.reduceat(gone, firsts[rows[k] : rows[k + 1]] - a)).tolist()
                gone_words[-1] = int(gone.sum())
        columns = batch.columns[:-1]
        columns[at] = pa.array(texts, pa.string())
        numbers = [pa.array(c, pa.int32()) for c in (counts, [len(g) for g in gone_lists], gone_words)]
        new = [*numbers[:2], pa.array(gone_lists, pa.list_(pa.int32())), numbers[2]]
        yield pa.RecordBatch.from_arrays([*columns, *new], names=[*batch.schema.names[:-1], *_NEW_COLUMNS])


def _seen_before(runs: DataFrame, name: str) -> DataFrame:
    """Those of the stored `runs` whose words stand at an earlier place, too."""
    origin = F.min(F.struct("doc_id", "first")).alias("origin")
    repeated = runs.groupBy("mark").agg(origin, F.count("*").alias("n")).where("n > 1")
    # Read from storage, the join is free to split a passage that very many documents have.
    return runs.join(stored(repeated.select("mark", "origin"), name), "mark").where(F.struct("doc_id", "first") > F.col("origin"))


def remove_repeated_passages(docs: DataFrame, run_words: int = RUN_WORDS, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Take out the words of passages seen before in the corpus.

    A passage is every run of `passage_words` words, wherever it begins, and every run of
    consecutive sentences with just enough sentences for `run_words` words; a sentence that
    long makes a run by itself. Words are compared with A-Z as a-z, white space is ignored.
    Of equal passages the first by doc_id and position stays, and the words of all others
    go, so at least one copy of every word remains.

    Passages at every word would be as many as words. So first only the runs and the
    landmarks of passages are counted (see `passages`), without their places. A filter of
    those that occur twice then tells, text by text, which runs and passages are worth
    comparing. What it lets pass by mistake finds no partner. Later copies of whole texts
    go without a comparison.

    Returns all rows and columns of `docs` (doc_id, text and any others) with the text cut
    and n_sentences (before the cut), n_removed and removed (numbers of the sentences of
    which no word is left, from 0) and n_removed_words; input columns of these names are
    replaced. Null, empty and short texts stay as they are, as do rows without a doc_id.
    Rows that repeat a doc_id count as one document. An empty table gives no rows.
    """
    schema = "mark long, doc_id long, first int, end int"
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    named = texts.withColumn("text_id", F.unhex(F.md5("text")))
    long = named.where(F.length("text") >= 2 * passage_words - 1).where(word_count(F.col("text")) >= passage_words)
    copied = long.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id != last_id")
    copies = stored(named.select("doc_id", "text_id").join(copied, "text_id").where("doc_id != first_id").select("doc_id").distinct(), "copied-texts")
    # A doc_id may have several texts; only if all are copies is it left out below.
    others = stored(named.select("doc_id", "text_id").distinct().groupBy("doc_id").count().where("count > 1").select("doc_id"), "ambiguous")
    copies = copies.join(others, "doc_id", "left_anti")
    left_out = F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies
    texts = texts.join(left_out, "doc_id", "left_anti")

    marks = map_arrow(texts, _runs(run_words, passage_words), schema).groupBy("mark").count().where("count > 1")
    marks = stored(marks.select(F.lit(0).alias("shard"), F.col("mark").alias("hash")), "repeated-marks")
    repeated = docs.sparkSession.sparkContext.broadcast(build_filters(marks, {0: marks.count()}, FILTER_BYTES)[0])
    runs = stored(map_arrow(texts, _runs(run_words, passage_words, repeated), schema), "runs")
    whole = stored(map_arrow(texts, _passages(passage_words, repeated), schema), "passages")
    gone = _seen_before(runs, "repeated-runs").unionByName(_seen_before(whole, "repeated-passages")).select("doc_id", "first", "end")
    gone = gone.unionByName(copies.select("doc_id", F.lit(0).alias("first"), F.lit((1 << 31) - 1).alias("end")))
    # First word and end in one number: long copies have a passage for every word.
    cuts = gone.groupBy("doc_id").agg(F.collect_list(F.col("first") * F.lit(1 << 32) + F.col("end")).alias("cuts"))

    kept = docs.drop(*_NEW_COLUMNS)
    rows = kept.select(F.col("doc_id").cast("long").alias("cut_from"), F.struct("*").alias("row")).join(
        cuts.withColumnRenamed("doc_id", "removed_from"), F.col("cut_from") == F.col("removed_from"), "left"
    )
    # The cuts come last, where no name matters.
    rows = rows.select("row.*", F.col("cuts").alias(f"cuts of {' '.join(kept.columns)}"))
    numbers = [StructField(c, ArrayType(IntegerType()) if c == "removed" else IntegerType()) for c in _NEW_COLUMNS]
    return map_arrow(rows, _cleaned, StructType([*kept.schema.fields, *numbers]))
