"""Exact top-k search by inner product.

Vectors are packed into tiles of a fixed number of rows.  Every pair of a query
tile and a candidate tile is one matrix product; a task keeps a running top-k
per query over its tiles, and the tasks' short lists are merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.llm.storage import stored
from salesmesh.session import ship_package

#: Rows of a tile: a product of two tiles takes 32 MB.
TILE_ROWS = 2048
#: Short lists merged at once.
FAN_IN = 32

_TILES = "width int, ids binary, vectors binary"
_BEST = "query_id long, best array<struct<score:long,vec_id:long>>"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (vec_id, vector) into tiles of equally long vectors."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def tile(width: int) -> pa.RecordBatch:
        ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(width)))
        return pa.RecordBatch.from_pydict(
            {"width": pa.array([width], pa.int32()), "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]}
        )

    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        lengths = vectors.value_lengths().to_numpy()
        flat, ends = vectors.flatten().to_numpy(), np.cumsum(lengths)
        for width in np.unique(lengths):
            rows = np.flatnonzero(lengths == width)
            for part in np.split(rows, range(TILE_ROWS, len(rows), TILE_ROWS)):
                values = flat[(ends[part] - width)[:, None] + np.arange(width)]
                waiting.setdefault(int(width), []).append((ids[part], values))
                if sum(len(x) for x, _ in waiting[int(width)]) >= TILE_ROWS:
                    yield tile(int(width))
    for width in list(waiting):
        yield tile(width)


def _best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of every row, by score down, then id up."""
    if scores.shape[1] > k:
        cut = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        sure = scores > cut[:, None]  # ties at the cut are settled by id below
        wide = int((scores >= cut[:, None]).sum(axis=1).max())
        if wide > k:
            low, high = np.iinfo(np.int64).min, np.iinfo(np.int64).max
            rank = np.where(sure, low, np.where(scores == cut[:, None], ids, high))
            pick = np.argpartition(rank, k - 1, axis=1)[:, :k]
        else:
            pick = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        scores, ids = np.take_along_axis(scores, pick, 1), np.take_along_axis(ids, pick, 1)
    order = np.lexsort((ids, -scores), axis=1)
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for width, q_ids, q, c_ids, c in zip(*(batch.column(n).to_pylist() for n in range(5))):
                ids = np.frombuffer(c_ids, dtype=np.int64)
                queries = np.frombuffer(q_ids, dtype=np.int64)
                scores = np.frombuffer(q).reshape(-1, width) @ np.frombuffer(c).reshape(-1, width).T
                scores[queries[:, None] == ids[None, :]] = -np.inf  # a query is no partner of its own
                found = _best_of(scores, np.broadcast_to(ids, scores.shape), k)
                if q_ids in best:
                    found = _best_of(*(np.concatenate(x, axis=1) for x in zip(best[q_ids], found)), k)
                best[q_ids] = found
        for q_ids, (scores, ids) in best.items():
            real = np.isfinite(scores)
            pairs = pa.StructArray.from_arrays(
                [pa.array(scores[real].astype(np.int64)), pa.array(ids[real])], ["score", "vec_id"]
            )
            ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(q_ids, dtype=np.int64)), pa.ListArray.from_arrays(ends, pairs)], ["query_id", "best"]
            )

    return search


def _merged(lists: DataFrame, k: int, *keys: str | Column) -> DataFrame:
    order = F.transform("all", lambda x: F.struct((-x["score"]).alias("down"), x["vec_id"].alias("vec_id")))
    top = F.transform(F.slice(F.array_sort(order), 1, k), lambda x: F.struct((-x["down"]).alias("score"), x["vec_id"].alias("vec_id")))
    return lists.groupBy("query_id", *keys).agg(F.flatten(F.collect_list("best")).alias("all")).withColumn("best", top).drop("all")


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are
    searched against all rows but themselves.  Components become
    ``floor(scale * x)``, so scores are whole numbers, exact up to 2**53.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id.  Left out are vectors that are NULL, empty or hold NULL, NaN or
    infinite components.  Vectors of another length than the query's are no
    candidates for it.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (
        vectors.where("vec_id is not null and size(embedding) > 0")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
        .where(finite)
    )
    scaled = valid.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    tiles = stored(scaled.select("vec_id", "vector").mapInArrow(_pack, _TILES), "vector-tiles")
    # the table is filtered in its own partitions; only the queries move, into as few parts as their size needs
    asking = scaled.where("asks").select("vec_id", "vector").hint("rebalance")
    queries = stored(asking.mapInArrow(_pack, _TILES), "query-tiles")
    queries = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])

    pairs = queries.hint("shuffle_replicate_nl").join(tiles, F.col("q_width") == F.col("width"))
    lists = pairs.select("width", "q_ids", "q_vectors", "ids", "vectors").mapInArrow(_search(k), _BEST)
    group = F.pmod(F.spark_partition_id(), F.lit(FAN_IN)).alias("branch")
    lists = _merged(lists.select("query_id", "best", group), k, "branch")
    return _merged(lists, k).select("query_id", F.posexplode("best").alias("rank", "match")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "match.vec_id", "match.score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth embedding."""
    return top_matches(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
