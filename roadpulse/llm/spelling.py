"""Spelling variants: words that differ by one character from a much more frequent word.

Every word's possible misspellings are generated and asked of Bloom filters of the
vocabulary, one for each word length, that every executor holds. Only the few that a
filter seems to know are moved to a join with the vocabulary, which drops false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.bloom import BloomFilter, build_filters
from roadpulse.llm.storage import map_arrow, stored
from roadpulse.llm.words import TextChunk, mixed, text_chunks

#: Letters of which words are made: a-z after lower-casing, and U+00C0 to U+00FF.
LETTERS = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint32)
#: Words with at least so many letters share a filter, so that their number is bounded.
LONG_WORD = 40
#: Bytes of all filters together, enough for 40 million words.
FILTER_BYTES = 128 << 20
#: Words whose edits one task generates, some 500 for each word.
WORDS_PER_TASK = 20_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_LETTER_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def letter_runs(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of the letters A-Z, a-z and U+00C0 to U+00FF."""
    data = chunk.data
    wide = data == 0xC3  # the first of two bytes of U+00C0 to U+00FF, and of nothing else
    inside = ((data | 32) >= 97) & ((data | 32) <= 122) | wide
    inside[1:] |= wide[:-1]
    return chunk.runs(inside)


def _counted(least_letters: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in text_chunks(batch.column(0)):
                starts, ends = letter_runs(chunk)
                letters = np.concatenate(([0], np.cumsum(chunk.data & 0xC0 != 0x80)))
                enough = letters[ends] - letters[starts] >= least_letters
                starts, lengths = starts[enough], (ends - starts)[enough]
                offsets = np.concatenate(([0], np.cumsum(lengths)))
                data = chunk.data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
                data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
                found.append(words.value_counts())
            if found:
                counts = pa.chunked_array(found).combine_chunks()
                table = pa.table({"word": counts.field(0).cast(pa.string()), "n": counts.field(1)})
                yield from table.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    return run


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """The words of all texts with their number of occurrences: word, n.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z.
    Shorter and rarer ones are left out. Null texts have no words.
    """
    partial = map_arrow(docs.select("text"), _counted(least_letters), "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, one after another, and where each word begins."""
    text = "".join(words.to_pylist())
    lengths = pc.utf8_length(words).to_numpy()
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), np.concatenate(([0], np.cumsum(lengths)))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _shard(length: int) -> int:
    return min(length, LONG_WORD)


def _same_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the places of its words, and their code points as a matrix."""
    points, starts = _letters(words)
    lengths = np.diff(starts)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, points[starts[rows][:, None] + np.arange(length)]


def _word_hash(sums: np.ndarray, length: int) -> np.ndarray:
    return mixed(sums + np.uint64(length))


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, points in _same_length(batch.column(0)):
            n, length = points.shape
            hashes = _word_hash((_LETTER_VALUES[points] * _powers(length)).sum(1, dtype=np.uint64), length)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, _shard(length), np.int32)), pa.array(hashes.view(np.int64))], names=["shard", "hash"])


def known_edits(points: np.ndarray, filters: dict[int, BloomFilter]) -> Iterator[tuple[np.ndarray, int, int]]:
    """Edits of words of one length that the filters seem to hold: rows, position, new letter.

    A letter is deleted (new letter -1) or replaced by a later one of LETTERS. All other
    single edits are such edits of the other word.
    """
    length = points.shape[1]
    values, powers = _LETTER_VALUES[points], _powers(length)
    before = np.zeros((len(points), length + 1), np.uint64)
    np.cumsum(values * powers, axis=1, out=before[:, 1:])
    whole = before[:, -1]
    shorter, same = filters.get(_shard(length - 1)), filters.get(_shard(length))
    for k in range(length):
        if shorter:
            # Of equal letters in a row, deleting any gives the same word.
            rows = np.flatnonzero(points[:, k] != points[:, k + 1]) if k + 1 < length else np.arange(len(points))
            sums = before[rows, k] + (whole[rows] - before[rows, k + 1]) * _INVERSE
            yield rows[shorter.holding(_word_hash(sums, length - 1))], k, -1
        rest = whole - values[:, k] * powers[k]
        for letter in LETTERS.tolist() if same else ():
            rows = np.flatnonzero(points[:, k] < letter)
            if len(rows):
                yield rows[same.holding(_word_hash(rest[rows] + _LETTER_VALUES[letter : letter + 1] * powers[k], length))], k, letter


def _edited(filters):
    """Words with those of their edits that the broadcast `filters` seem to hold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sources, edits = batch.column(0).to_pylist(), [], []
            for places, points in _same_length(batch.column(0)):
                for rows, k, letter in known_edits(points, filters.value):
                    new = chr(letter) if letter >= 0 else ""
                    found = places[rows].tolist()
                    sources += found
                    edits += [words[i][:k] + new + words[i][k + 1 :] for i in found]
            chosen = batch.take(pa.array(sources, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(edits, pa.string())], names=["word", "n", "edit"])

    return run


def neighbours(words: DataFrame) -> DataFrame:
    """For every word of `words` (word, n) with neighbours: word, n_near and the most frequent as near (n, word).

    Two words are neighbours if one inserted, deleted or replaced letter makes them equal.
    Of neighbours that are equally frequent the first in code-point order is named.
    """
    hashes = stored(map_arrow(words.select("word"), _hashed, "shard int, hash long"), "word-hashes")
    sizes = {r["shard"]: r["count"] for r in hashes.groupBy("shard").count().collect()}
    filters = words.sparkSession.sparkContext.broadcast(build_filters(hashes, sizes, FILTER_BYTES))
    # A few megabytes of words have very many edits, so they are dealt to more tasks than their size asks for.
    dealt = words.select("word", "n").repartition(max(1, sum(sizes.values()) // WORDS_PER_TASK))
    edits = map_arrow(dealt, _edited(filters), "word string, n long, edit string")
    known = words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    pairs = edits.join(known, "edit").select(
        F.explode(
            F.array(
                F.struct("word", F.struct((-F.col("edit_n")).alias("less"), F.col("edit").alias("word")).alias("near")),
                F.struct(F.col("edit").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("word")).alias("near")),
            )
        ).alias("pair")
    )
    best = pairs.select("pair.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    return best.select("word", "n_near", F.struct((-F.col("near.less")).alias("n"), "near.word").alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """For every word of `forms` (word, form), the last form that it leads to: word, root.

    Each round doubles the steps taken. Forms must not lead in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of `docs` (text) with the usual spelling that they seem to vary.

    Words are as in `word_counts`. A word's form is its most frequent neighbour (see
    `neighbours`), if that occurs at least `times` as often as the word. Returns one row for
    each word: word, form (null if it has none), root (where its forms end; the word itself
    without a form), n, n_near (its neighbours) and form_n (occurrences of the form, or
    null). Null and empty texts have no words; without words there are no rows.

    The filters have a bounded size. Every pair that they let pass is checked against the
    vocabulary, so they decide no result.
    """
    words = stored(word_counts(docs, least_letters, least_count), "words")
    near = words.join(neighbours(words), "word", "left")
    usual = F.col("near.n") >= times * F.col("n")
    found = stored(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near.word")).alias("form"), F.when(usual, F.col("near.n")).alias("form_n")),
        "forms",
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
