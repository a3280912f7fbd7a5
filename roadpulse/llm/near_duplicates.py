"""Near-duplicate documents by min-max hashing of their word windows.

Every permutation of the hashed windows gives two signature values, its minimum and its
maximum, so a signature takes half the hash evaluations of plain min-hashing. Bands of
signature values bring likely partners together; links are then confirmed on the full
window sets, so that no estimate decides a result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import map_arrow, sorted_groups, stored
from roadpulse.llm.words import distinct, mixed, text_chunks, windows
from roadpulse.operators.components import connected_components

#: Signature values in a band, and bands. Two texts that are alike to 0.8 share no band in 7 of
#: 100,000 cases, and in one of a million at 0.85; a third text often links them even then.
BAND_VALUES = 5
BANDS = 24
#: Documents of a family that are compared in one task; larger families are cut into blocks.
BLOCK = 512
#: Family members of which the list is sent to all executors (16 bytes each) rather than joined.
BROADCAST_ROWS = 1_000_000


def window_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of a text column: first row, distinct windows of lower-cased words, their bounds."""
    for chunk in text_chunks(column):
        starts, ends = chunk.words()
        found, bounds = windows(chunk.hashes(starts, ends, lower=True), chunk.per_row(starts), size)
        yield chunk.first, *distinct(found, bounds)


def min_max_signature(values: np.ndarray, starts: np.ndarray, permutations: int) -> np.ndarray:
    """Minimum and maximum of each set under each permutation; sets begin at `starts` and none is empty."""
    out = np.empty((len(starts), 2 * permutations), np.uint64)
    factors = mixed(np.arange(1, permutations + 1, dtype=np.uint64)) | np.uint64(1)
    for k, factor in enumerate(factors):
        permuted = values * factor
        out[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    return out


def _signatures(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, values, bounds in window_sets(batch.column(1), size):
                n = np.diff(bounds)
                some = n > 0
                marks = np.zeros((2, len(n)), np.uint64)
                bands = np.zeros((len(n), BANDS), np.uint64)
                if some.any():
                    starts = bounds[:-1][some]
                    marks[0, some] = np.add.reduceat(values, starts)
                    marks[1, some] = np.add.reduceat(mixed(values), starts)
                    signature = min_max_signature(values, starts, BANDS * BAND_VALUES // 2)
                    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(starts), 1))
                    for k in range(BAND_VALUES):
                        keys = mixed(keys + signature[:, k::BAND_VALUES])
                    bands[some] = keys
                flat = pa.array(bands[some].ravel().view(np.int64))
                at = pa.array(np.concatenate(([0], np.cumsum(np.where(some, BANDS, 0)))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(n)), pa.array(n), *(pa.array(m.view(np.int64)) for m in marks), pa.ListArray.from_arrays(at, flat)],
                    names=["doc_id", "n_shingles", "mark1", "mark2", "bands"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in window_sets(batch.column(2), size):
                rows = len(bounds) - 1
                sets = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), batch.column(1).slice(first, rows), pa.array(sets, pa.binary())],
                    names=["id", "family", "shingles"],
                )

    return run


def linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of those that it reaches by links of at least `percent` similarity."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    # A window that one set alone has adds to no intersection.
    shared = np.bincount(column) > 1
    rank = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), sizes)[shared[column]]
    column = rank[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(shared.sum())
    step = max(1, min(columns, max(1024, (1 << 22) // len(sets))))
    for first in range(0, columns, step):
        a, b = np.searchsorted(column, (first, first + step))
        part = np.zeros((len(sets), step), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    link = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        low = np.where(link, label[None], len(sets)).min(1)
        low = np.minimum(low, label)[low]
        if (low == label).all():
            return label
        label = low


def _links(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["family", "tile"]):
            group = group.sort_by("id")
            ids = group["id"].to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]]
            first = linked_to(sets, percent)
            new = first != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(ids[first[new]])], names=["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group the documents whose window sets are alike to at least `percent` per cent.

    `docs` has doc_id and text; other columns are ignored, and so are rows without a doc_id.
    A repeated row gets its own row of the result, with the same values. Texts are
    lower-cased (A-Z) and cut into words; their sets hold every run of `shingle_words`
    consecutive words, or all words as one run in a shorter text. Returns one row for each
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links,
    which may be its own) and kept (whether that is its own). A null, empty or blank text
    has no windows, is linked with nothing and is kept. An empty table gives no rows.

    Documents with equal sets are joined first, by two 64-bit sums of their windows. Of the
    other sets, those that share a band form families. Each family is compared in full,
    in blocks where it is large, and passes on its groups, never its pairs.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text"))
    signatures = stored(
        map_arrow(docs, _signatures(shingle_words), "doc_id long, n_shingles long, mark1 long, mark2 long, bands array<long>"),
        "signatures",
    )
    marks = ["n_shingles", "mark1", "mark2"]
    classes = signatures.where("n_shingles > 0").groupBy(*marks).agg(F.min("doc_id").alias("class_id"))
    # Read from storage, the join is free to split a large group of copies.
    classes = stored(classes, "classes")
    members = stored(signatures.select("doc_id", *marks).join(classes, marks, "left"), "members")
    single = signatures.join(members.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
    banded = single.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))
    families = stored(families.withColumnRenamed("component", "family"), "families")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))

    chosen = F.broadcast(families) if families.count() <= BROADCAST_ROWS else families
    texts = docs.join(chosen, docs.doc_id == families.id).select("id", "family", "text")
    sets = map_arrow(texts, _sets(shingle_words), "id long, family long, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tiles = (
        sets.join(sizes, "family")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("tile"), "id", "shingles")
    )
    tiles = tiles.repartition("family", "tile").sortWithinPartitions("family", "tile")
    links = map_arrow(tiles, _links(percent), "a long, b long")
    groups = connected_components(links)
    component = F.coalesce("component", "class_id", "doc_id")
    return members.join(groups, members.class_id == groups.id, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
