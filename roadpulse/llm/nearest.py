"""Exact nearest neighbours by inner product, in tiles of queries and candidates.

Within a tile all products are first taken on vectors rounded to 8-bit integers. The
rounding errors bound how far such a product can be off, so most pairs are ruled out
without loss; the others are computed in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import map_arrow, sorted_groups

QUERY_TILE = 8192
CANDIDATE_TILE = 4096
_BLOCK = 256
#: Dimensions of which products of 8-bit values add up exactly in float32.
EXACT_DIMENSIONS = 1000


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, without null or non-finite components, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scale, and the
    lengths of the rounded vectors and of what rounding took away."""
    scale = np.abs(vectors).max(1) / 127
    values = np.rint(vectors / scale[:, None])
    near = values * scale[:, None]
    return values.astype(np.float32), scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def tile_neighbours(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k nearest of a tile's candidates: query row, candidate row, score.

    Candidates are sorted by id. Of equal vectors only the first k + 1 can be among the results.
    """
    _, kind = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(kind.ravel(), kind="stable")
    sorted_kind = kind.ravel()[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_kind, sorted_kind)
    some = np.sort(order[place <= k])
    ids, vectors = ids[some], vectors[some]
    c, c_scale, c_length, c_rest = rounded(vectors)
    q, q_scale, q_length, q_rest = rounded(queries)
    c_full = np.linalg.norm(vectors, axis=1)
    found = []
    for a in range(0, len(queries), _BLOCK):
        block = slice(a, a + _BLOCK)
        slices = (slice(d, d + EXACT_DIMENSIONS) for d in range(0, q.shape[1], EXACT_DIMENSIONS))
        product = sum((q[block, d] @ c[:, d].T).astype(np.float64) for d in slices) * q_scale[block, None] * c_scale
        error = (q_length[block, None] * c_rest + q_rest[block, None] * c_full) * (1 + 1e-9) + 1e-12 * (q_length[block, None] * c_length)
        own = query_ids[block, None] == ids
        product[own] = -np.inf
        if len(ids) > k:
            least = np.partition(product - error, len(ids) - k, axis=1)[:, len(ids) - k, None]
            rows, columns = np.nonzero((product + error >= least) & ~own)
        else:
            rows, columns = np.nonzero(~own)
        scores = np.empty(len(rows))
        for b in range(0, len(rows), 1 << 16):
            part = slice(b, b + (1 << 16))
            scores[part] = (queries[a + rows[part]] * vectors[columns[part]]).sum(1)
        order = np.lexsort((columns, -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        found.append((a + rows[best], some[columns[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _tiles(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, ["tile"]):
            tile = tile.sort_by("vec_id")
            asks = tile["asks"].to_numpy()
            ids = tile["vec_id"].to_numpy()
            flat = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            vectors = flat.reshape(len(ids), -1).astype(np.float64)
            if asks.any() and not asks.all():
                rows, columns, scores = tile_neighbours(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[asks][rows]), pa.array(ids[~asks][columns]), pa.array(scores)], schema=schema)

    return run


def _merged(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vec_id, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                else:
                    heapq.heappushpop(heap, (score, -vec_id))
        rows = [(q, rank, -v, s) for q, heap in heaps.items() for rank, (s, v) in enumerate(sorted(heap, reverse=True), 1)]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "rank", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates in `vectors` with the largest inner product, for each row of `queries`.

    Both have vec_id (never null) and embedding (an array of numbers); other columns are
    ignored. A query's own vec_id is no candidate for it. Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller vec_id; fewer rows where there are fewer
    candidates. Vectors that are null, zero, or hold null or non-finite components take no
    part, and vectors meet only those of their own length. Rows that are repeated in full
    count as often as they occur. Empty tables give no rows.

    Queries and candidates are dealt into tiles by hash; each pair of tiles is one unit of
    work, and passes on k rows for each of its queries.
    """
    kind = vectors.schema["embedding"].dataType
    ready = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    asked = queries.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("vector"))
    across, down = (max(1, -(-df.count() // size)) for df, size in ((vectors, CANDIDATE_TILE), (queries, QUERY_TILE)))

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(down if asks else across))
        other = F.explode(F.sequence(F.lit(0), F.lit((across if asks else down) - 1)))
        row, column = ("own", "other") if asks else ("other", "own")
        tile = (F.size("vector") * down + F.col(row)) * across + F.col(column)
        return df.withColumn("own", own).withColumn("other", other).select(tile.alias("tile"), F.lit(asks).alias("asks"), "vec_id", "vector")

    tiles = dealt(ready, False).unionByName(dealt(asked, True)).repartition(F.col("tile")).sortWithinPartitions("tile")
    found = map_arrow(tiles, _tiles(k), "query_id long, vec_id long, score double")
    return map_arrow(found.repartition("query_id"), _merged(k), "query_id long, rank int, vec_id long, score double")
