"""Repeated strings of bytes in a corpus, found in suffix arrays that are dealt over many tasks.

Suffixes that share their first bytes must meet in one task. A landmark sees to that: of
all short strings in a window of `least` bytes the one that hashes lowest, so that equal
windows have equal landmarks at equal distance. Each task sorts the suffixes around the
copies of a landmark, with the common prefixes of neighbours, and scans them with a stack
for the tree of common-prefix intervals. An interval is a repeat if its suffixes do not
all continue alike to the left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.bloom import BloomFilter, build_filters
from roadpulse.llm.storage import map_arrow, stored
from roadpulse.llm.words import TextChunk, text_chunks

#: Bytes of a repeat, at least.
LEAST_BYTES = 200
#: Bytes of the strings among which landmarks are chosen.
MARK_BYTES = 64
#: Bytes of the filter of landmarks that occur twice, enough for 40 million of them.
FILTER_BYTES = 128 << 20
#: Copies of landmarks whose surroundings are sorted together, some 1 KB each.
COPIES = 30_000
#: A landmark with more copies than this is not sorted in one task; its windows are counted instead.
MOST_COPIES = 500_000
#: Groups of equal texts of which the list is sent to all executors (32 bytes each) rather than joined.
BROADCAST_ROWS = 1_000_000


def landmarks(chunk: TextChunk, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of `least` bytes with one landmark: first and last window start, landmark, its hash."""
    n = len(chunk.data)
    none = np.zeros(0, np.int64)
    if n < least:
        return none, none, none, none.view(np.uint64)
    at = np.arange(n - MARK_BYTES + 1)
    hashes = chunk.hashes(at, at + MARK_BYTES)
    # The place in the last bits makes the first of equal strings the lowest.
    place = np.uint64((1 << n.bit_length()) - 1)
    low, width, windows = (hashes & ~place) | at.view(np.uint64), 1, least - MARK_BYTES + 1
    while width < windows:
        step = min(width, windows - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    mark = (low & place).astype(np.int64)
    begins = np.zeros(n, np.int32)
    begins[chunk.bounds[1:-1][chunk.bounds[1:-1] < n]] = 1
    text = np.cumsum(begins)
    whole = text[: n - least + 1] == text[least - 1 :]  # the window lies in one text
    change = np.ones(len(mark), bool)
    change[1:] = (mark[1:] != mark[:-1]) | (text[1 : len(mark)] != text[: len(mark) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(mark)) - 1
    first, last = first[whole[first]], last[whole[first]]
    return first, last, mark[first], hashes[mark[first]]


def _marks(least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                _, _, _, hashes = landmarks(chunk, least)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["mark"])

    return run


def _surroundings(least: int, repeated):
    """What lies around the landmarks that the broadcast filter holds: all windows with that landmark."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for chunk in text_chunks(batch.column(1)):
                first, last, mark, hashes = landmarks(chunk, least)
                known = repeated.value.holding(hashes)
                first, last, mark, hashes = first[known], last[known], mark[known], hashes[known]
                row = np.searchsorted(chunk.bounds, first, "right") - 1
                data = chunk.data.tobytes()
                bodies = [data[a:b] for a, b in zip(first.tolist(), (last + least).tolist(), strict=True)]
                columns = [
                    pa.array(hashes.view(np.int64)), ids.take(pa.array(chunk.first + row)), pa.array(first - chunk.bounds[row]),
                    pa.array((mark - first).astype(np.int32)), pa.array(bodies, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["mark", "text_id", "start", "before", "body"])

    return run


def interval_tree(prefixes: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals of sorted suffixes that share `least` bytes or more, as long as can be: first, last, bytes shared.

    `prefixes` has what each suffix but the last shares with the next. Inner intervals come first.
    """
    stack = []
    for k, shared in enumerate([*prefixes, 0]):
        first = k
        while stack and stack[-1][1] > shared:
            first, length = stack.pop()
            yield first, k, length
        if shared >= least and (not stack or stack[-1][1] < shared):
            stack.append((first, shared))


class SortedSuffixes:
    """The suffixes at one distance before the copies of many landmarks, sorted, with common prefixes.

    Suffixes at different distances share no window, so each distance has its own order. That
    of the next follows from the last one by a stable sort of the bytes in front.
    """

    def __init__(self, marks: np.ndarray, before: np.ndarray, bodies: pa.Array, least: int):
        self.least, self.before, self.distance = least, before, 0
        offsets = np.frombuffer(bodies.buffers()[1], np.int32)[bodies.offset : bodies.offset + len(bodies) + 1].astype(np.int64)
        self.data = np.frombuffer(bodies.buffers()[2], np.uint8)
        self.at = offsets[:-1] + before
        _, self.family = np.unique(marks, return_inverse=True)
        right = np.minimum(offsets[1:] - self.at, least)
        width = -(-least // 8) * 8
        text = np.lib.stride_tricks.sliding_window_view(np.append(self.data, np.zeros(width, np.uint8)), width)[self.at]
        text[np.arange(width) >= right[:, None]] = 0
        keys = text.view(">u8").astype(np.uint64).T
        self.order = np.lexsort((right, *keys[::-1], self.family))
        text, right = text[self.order], right[self.order]
        differ = text[1:] != text[:-1]
        shared = np.where(differ.any(1), differ.argmax(1), width)
        shared = np.minimum(shared, np.minimum(right[1:], right[:-1]))
        self.prefixes = np.append(0, np.where(np.diff(self.family[self.order]) == 0, shared, 0))

    def in_front(self) -> np.ndarray:
        """The byte before each suffix; where its surroundings begin, a number that no other has."""
        place = self.at[self.order] - self.distance - 1
        inside = self.before[self.order] > self.distance
        return np.where(inside, self.data[np.maximum(place, 0)], 256 + np.arange(len(place)))

    def extend(self) -> bool:
        """Go one byte to the left; suffixes whose surroundings end drop out. False if none is left."""
        front = self.in_front()
        stay = np.flatnonzero(front < 256)
        if not len(stay):
            return False
        key = self.family[self.order[stay]] * 256 + front[stay]
        moved = np.argsort(key, kind="stable")
        key, was = key[moved], stay[moved]
        same = np.flatnonzero(key[1:] == key[:-1])
        shared = np.zeros(len(was), np.int64)
        if len(same):
            spans = np.column_stack((was[same] + 1, was[same + 1] + 1)).ravel()
            shared[same + 1] = np.minimum.reduceat(np.append(self.prefixes, 0), spans)[::2] + 1
        self.order, self.prefixes, self.distance = self.order[was], shared, self.distance + 1
        return True

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        """First, last and common length of the intervals whose suffixes differ in the byte in front."""
        long = self.prefixes >= self.least
        if not long.any():
            return
        front = self.in_front()
        changes = np.cumsum(np.append(0, front[1:] != front[:-1]))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], long, [False]))))
        firsts, lasts = edges[::2] - 1, edges[1::2] - 1
        diverse = changes[firsts] != changes[lasts]
        for first, last in zip(firsts[diverse].tolist(), lasts[diverse].tolist(), strict=True):
            if last == first + 1:
                yield first, last, int(self.prefixes[last])
                continue
            for a, b, length in interval_tree(self.prefixes[first + 1 : last + 1].tolist(), self.least):
                if changes[first + a] != changes[first + b]:
                    yield first + a, first + b, length


def _by_landmark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by mark, in tables of about COPIES rows that hold all rows of their marks."""
    waiting, held = [], 0
    for batch in batches:
        marks = batch["mark"].to_numpy()
        if held + len(marks) >= COPIES:
            new = np.flatnonzero(np.diff(marks, prepend=waiting[-1]["mark"][-1].as_py() if waiting else marks[0]))
            if len(new):
                yield pa.Table.from_batches([*waiting, batch.slice(0, new[-1])])
                waiting, held, batch = [], 0, batch.slice(new[-1])
        if batch.num_rows:
            waiting.append(batch)
            held += batch.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting)


def _merged(owner: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each owner, with those that touch made one."""
    order = np.lexsort((first, owner))
    owner, first, end = owner[order], first[order], end[order]
    base = owner * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + base)
    new = np.append(True, (first + base)[1:] > reach[:-1])[: len(owner)]
    starts = np.flatnonzero(new)
    return owner[starts], first[starts], (reach - base)[np.append(starts[1:], len(owner)) - 1] if len(starts) else end


def _scanned(least: int, groups: bool):
    """Each repeat with all its places, or only the spans of text that repeats cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_landmark(batches):
            table = table.combine_chunks()
            ids, marks, start, before = table["text_id"], table["mark"].to_numpy(), table["start"].to_numpy(), table["before"].to_numpy()
            suffixes = SortedSuffixes(marks, before, table["body"].combine_chunks(), least)
            found = []
            while True:
                covered = np.zeros(len(suffixes.order), np.int64)
                for a, b, length in suffixes.repeats():
                    own = suffixes.order[a : b + 1]
                    if groups:
                        place = start[own] + before[own] - suffixes.distance
                        name = f"{int(marks[own[0]]) & (1 << 64) - 1:016x}-{suffixes.distance}-{a}"
                        columns = [pa.array([name] * len(own)), pa.array(np.full(len(own), length)), ids.take(pa.array(own)).combine_chunks(), pa.array(place)]
                        yield pa.RecordBatch.from_arrays(columns, names=["repeat", "length", "text_id", "start"])
                    else:
                        covered[a : b + 1] = np.maximum(covered[a : b + 1], length)
                some = np.flatnonzero(covered)
                own = suffixes.order[some]
                first = start[own] + before[own] - suffixes.distance
                found.append((own, first, first + covered[some]))
                if not suffixes.extend():
                    break
            if not groups:
                owner, first, end = _merged(*(np.concatenate(c) for c in zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)).combine_chunks(), pa.array(first), pa.array(end)], names=["text_id", "first", "end"])

    return run


def _windows(least: int):
    """Every window around each landmark by its hash, for landmarks with very many copies."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                body, start = rows["body"], rows["start"].to_numpy()
                offsets = np.frombuffer(body.buffers()[1], np.int32)[body.offset : body.offset + len(body) + 1].astype(np.int64)
                data = np.frombuffer(body.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
                offsets = offsets - offsets[0]
                counts = np.diff(offsets) - least + 1
                row = np.repeat(np.arange(len(counts)), counts)
                at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = offsets[row] + at
                hashes = TextChunk(data, offsets, 0).hashes(first, first + least)
                columns = [pa.array(hashes.view(np.int64)), rows["text_id"].take(pa.array(row)), pa.array(start[row] + at)]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "text_id", "first"])

    return run


def _around_landmarks(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The surroundings of all landmarks that occur twice or more in `texts` (text_id, text), and how often each does."""
    marks = map_arrow(texts, _marks(least), "mark long")
    counts = stored(marks.groupBy("mark").agg(F.count("*").alias("copies")).where("copies > 1"), "landmarks")
    repeated = build_filters(counts.select(F.lit(0).alias("shard"), F.col("mark").alias("hash")), {0: counts.count()}, FILTER_BYTES)[0]
    sent: BloomFilter = texts.sparkSession.sparkContext.broadcast(repeated)
    return map_arrow(texts, _surroundings(least, sent), "mark long, text_id binary, start long, before int, body binary"), counts


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_id"))


def repeat_groups(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Every maximal repeat of `least` bytes or more in `docs` (doc_id, text) with all its places.

    Returns repeat (a name), length (bytes), doc_id and start. A repeat is maximal if its copies
    do not all go on alike on either side. Only what lies around one landmark is compared, so
    a repeat of more than `least` bytes may come in parts that overlap. Where many texts are
    alike there are very many repeats; `remove_repeats` does not list them.
    """
    texts = _identified(docs).withColumn("text_id", F.encode(F.col("doc_id").cast("string"), "utf-8")).select("text_id", "text")
    around, _ = _around_landmarks(texts, least)
    found = map_arrow(around.repartition("mark").sortWithinPartitions("mark"), _scanned(least, True), "repeat string, length long, text_id binary, start long")
    return found.select("repeat", "length", F.decode("text_id", "utf-8").cast("long").alias("doc_id"), "start")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"], strict=True):
            text = text.as_py() or b""
            if spans.values is None:
                rows.append((len(text), 0, [], text))
                continue
            first, end = np.divmod(spans.values.to_numpy(), 1 << 32)
            _, first, end = _merged(np.zeros(len(first), np.int64), first, end)
            edges = [0, *np.column_stack((first, end)).ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(text), len(text) - len(kept), [{"first": a, "end": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2], strict=True)], kept))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        made = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), span, pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *made], names=["doc_id", "n_bytes", "n_removed", "removed", "kept"])


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES, most_copies: int = MOST_COPIES) -> DataFrame:
    """Take out of every text each byte of a string of `least` bytes that begins anywhere else too.

    `docs` has doc_id and text; other columns are ignored. Texts are taken as UTF-8, and no
    string crosses from one to the next. All copies go, also the first and those in the same text.
    Returns a row for each row of `docs`: doc_id, n_bytes, n_removed, removed (spans: first
    byte, end) and kept (the bytes left, which may begin or end inside a character). Null
    texts count as empty. Repeated rows are copies of each other. An empty table gives no rows.

    Equal texts are found first, and one of them stands for all. Landmarks with more than
    `most_copies` copies are not sorted: their windows are counted, by 64-bit hashes.
    """
    rows = _identified(docs)
    sizes = rows.groupBy("text_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("end"))
    copied = stored(sizes.where("copies > 1"), "copied-texts")
    known = copied.select("text_id", "first_id")
    known = F.broadcast(known) if known.count() <= BROADCAST_ROWS else known
    texts = rows.join(known, "text_id", "left").where("first_id IS NULL OR first_id = doc_id").select("text_id", "text")

    around, counts = _around_landmarks(texts, least)
    around, hot = stored(around, "surroundings"), counts.where(F.col("copies") > most_copies).select("mark")
    sorted_rows = around.join(hot, "mark", "left_anti").repartition("mark").sortWithinPartitions("mark")
    spans = map_arrow(sorted_rows, _scanned(least, False), "text_id binary, first long, end long")
    windows = map_arrow(around.join(hot, "mark", "left_semi"), _windows(least), "window long, text_id binary, first long")
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    counted = windows.join(twice, "window").select("text_id", "first", (F.col("first") + least).alias("end"))
    whole = copied.where(F.col("end") >= least).select("text_id", F.lit(0).cast("long").alias("first"), F.col("end").cast("long"))
    packed = (F.col("first") * F.lit(1 << 32) + F.col("end")).alias("span")
    cuts = spans.unionByName(counted).unionByName(whole).select("text_id", packed).groupBy("text_id").agg(F.collect_set("span").alias("spans"))
    cut = rows.join(cuts, "text_id", "left").select("doc_id", "text", "spans")
    return map_arrow(cut, _cut, "doc_id long, n_bytes long, n_removed long, removed array<struct<first:long,end:long>>, kept binary")
