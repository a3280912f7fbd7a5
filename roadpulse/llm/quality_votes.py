"""Quality of texts from rules that vote or abstain, weighed by their estimated accuracy.

No labels are needed. Which votes go together tells how far each can be trusted: expectation
maximisation estimates how often every rule votes either way on good and on bad texts, and
from that the probability that a text is good. A rule that also objects to many texts that
all others praise loses its say.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import map_arrow, stored
from roadpulse.llm.words import TextChunk, distinct, mixed, text_chunks, windows

#: Share of good texts that is assumed before any rule has voted.
GOOD_SHARE = 0.8
_NOT_LINE = np.zeros(256, bool)
_NOT_LINE[10] = True
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals"]


def text_counts(chunk: TextChunk) -> list[np.ndarray]:
    """The COUNTS of each text of a chunk.

    word_chars are characters in words; n_dup_lines lines that hold a word and equal an
    earlier line; n_repeat_words words in runs of three words that the text has twice or more.
    """
    starts, ends = chunk.words()
    rows = chunk.per_row(starts)

    def summed(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])

    characters = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
    hashes = chunk.hashes(starts, ends)
    lines, line_ends = chunk.spans(_NOT_LINE)
    full = np.searchsorted(starts, lines) < np.searchsorted(starts, line_ends)
    lines, line_ends = lines[full], line_ends[full]
    by_line = chunk.per_row(lines)
    _, other_lines = distinct(chunk.hashes(lines, line_ends), by_line)
    _, other_words = distinct(hashes, rows)

    triples, bounds = windows(hashes, rows, 3)
    row = np.repeat(np.arange(chunk.rows), np.diff(bounds))
    own = mixed(triples + row.astype(np.uint64))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    again = np.zeros(len(own), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = (rows[:-1][row] + np.arange(len(own)) - bounds[:-1][row])[again]
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[first + k] = True
    return [
        np.diff(rows),
        summed(characters[ends] - characters[starts], rows),
        summed(_SYMBOLS[chunk.data], chunk.bounds),
        np.diff(by_line) - np.diff(other_lines),
        summed(repeated, rows),
        np.diff(by_line),
        np.diff(other_words),
        summed(_UPPER[chunk.data], chunk.bounds),
    ]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            counts = [pa.array(c.astype(np.int64)) for c in text_counts(chunk)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, chunk.rows), *counts], names=["doc_id", *COUNTS])


def votes() -> list[Column]:
    """One vote for each rule: 1 good, 2 bad, 0 abstains. Between both ranges a rule is not sure."""
    per_word = [F.col(c) / F.greatest("n_words", F.lit(1)) for c in ("n_symbols", "n_repeat_words", "n_capitals", "n_distinct_words", "word_chars")]
    symbols, repeats, capitals, variety, length = per_word
    same_lines, unusual = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.abs(length - 6)
    ranges = [
        (symbols < 0.05, symbols > 0.3), (repeats < 0.2, repeats > 0.4), (capitals < 0.5, capitals > 1.5),
        (variety > 0.2, variety < 0.1), (unusual < 3, unusual > 4.5), (same_lines < 0.2, same_lines > 0.5),
    ]
    return [F.when(bad, 2).when(good, 1).otherwise(0) for good, bad in ranges]


def good_probabilities(patterns: np.ndarray, counts: np.ndarray, good_share: float = GOOD_SHARE, rounds: int = 100) -> np.ndarray:
    """For each pattern of votes (0, 1 or 2 by rule), seen `counts` times, how likely its texts are good.

    For good and for bad texts apart, each rule that votes has a chance to say good or bad.
    These start from the belief that good texts hardly ever meet an objection, and every
    round measures them anew on all patterns by what all rules together say of them.
    `good_share` of all texts are taken to be good before any vote; estimated too, that
    share would grow until nothing is bad.
    """
    cast = (patterns[:, :, None] == np.arange(1, 3)).astype(float)  # pattern, rule, vote
    chances = np.tile(np.array([[0.998, 0.002], [0.7, 0.3]])[:, None], (1, patterns.shape[1], 1))
    belief = chances * 2  # counts as two texts, so that no chance becomes 0
    for _ in range(rounds):
        good, bad = np.einsum("prv,krv->kp", cast, np.log(chances))
        p = 1 / (1 + np.exp(np.clip(bad - good + np.log(1 / good_share - 1), -500, 500)))
        seen = np.einsum("kp,prv->krv", np.stack((p, 1 - p)) * counts, cast) + belief
        chances = seen / seen.sum(2, keepdims=True)
    return p


def quality_by_votes(docs: DataFrame) -> DataFrame:
    """Judge every whole text of `docs` (doc_id, text) by the rules of `votes`.

    Returns one row for each input row: doc_id, the COUNTS, base_failed (fewer than 50 words,
    or more than half of them in repeated runs), quality (the probability that the text is
    good) and kept (quality of at least one half without base_failed). A null or blank text
    has no words and fails. Other columns are ignored; an empty table gives no rows.

    Accuracies are learned from the texts without base_failed, and hold for all. Votes are
    counted by pattern, of which there are at most 3 to the power
    of the number of rules, and only these counts are brought to the driver.
    """
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    counted = map_arrow(texts, _counted, schema)
    pattern = sum((v * 3**k for k, v in enumerate(votes())), F.lit(0)).cast("int")
    counted = stored(counted.withColumn("pattern", pattern), "quality-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = counted.groupBy("pattern").agg(F.count_if(~failed)).orderBy("pattern").collect()
    codes, counts = (np.array([r[k] for r in found], np.int64) for k in (0, 1))
    rules = codes[:, None] // 3 ** np.arange(len(votes())) % 3
    rows = list(zip(codes.tolist(), good_probabilities(rules, counts).tolist(), strict=True)) if len(codes) else []
    judged = docs.sparkSession.createDataFrame(rows, "pattern int, quality double")
    return (
        counted.join(F.broadcast(judged), "pattern")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= 0.5))
        .drop("pattern")
    )
