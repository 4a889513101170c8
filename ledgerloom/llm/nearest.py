"""Exact top-k search by inner product, as a Voronoi join.

Queries and data are grouped by their nearest pivot.  From small summaries of
the query groups (their radius, and a score that each query is sure to reach)
follows which data rows can still matter to a group; only those are sent to
it, and each group is then solved on its own, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import read_table, written

#: Vectors drawn to bound each query's k-th score from below; the first of them are the pivots.
WITNESSES = 1024
PIVOTS = 16
#: Rows of data, and queries, that one task compares.
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with each component as floor(scale * x).

    Rows without a vec_id or with a null vector, a null component or one that
    is not finite are left out.  If a vec_id repeats, its smallest vector counts.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(sound).select(F.col("vec_id").cast("long"), value.alias("value")) \
        .groupBy("vec_id").agg(F.min("value").alias("value")) \
        .select("vec_id", F.transform("value", lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def _place(witness_ids: np.ndarray, witnesses: np.ndarray, pivots: np.ndarray, kind: str, every: int, k: int):
    """Group each row by its nearest pivot; for queries, add the k-th score among the witnesses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            rows = _matrix(batch.column("vector"), witnesses.shape[1])
            gap = (rows ** 2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots ** 2).sum(1)
            cell = gap.argmin(axis=1)
            floor, asks = np.full(len(ids), -np.inf), ids % every == 0
            if asks.any() and len(witnesses) > k:
                scores = rows[asks] @ witnesses.T
                scores[ids[asks][:, None] == witness_ids] = -np.inf
                floor[asks] = np.partition(scores, -k, axis=1)[:, -k]
            packed = [r.tobytes() for r in rows.astype(kind)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(asks), pa.array(cell, pa.int64()),
                 pa.array(np.linalg.norm(rows - pivots[cell], axis=1)), pa.array(floor), pa.array(packed, pa.binary())],
                names=["vec_id", "asks", "cell", "distance", "floor", "packed"])
    return run


def _send(cells: np.ndarray, pivots: np.ndarray, radius: np.ndarray, floor: np.ndarray, kind: str):
    """Copy each data row to the query groups for which it may reach the top.

    No query within ``radius`` of pivot p scores above p.x + radius * |x|.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("packed")
            rows = np.frombuffer(b"".join(packed.to_pylist()), kind).reshape(len(batch), -1).astype(float)
            most = rows @ pivots[cells].T + np.linalg.norm(rows, axis=1)[:, None] * radius
            row, group = np.nonzero(most + 1e-6 * (1 + np.abs(most)) >= floor)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(cells[group], pa.int64()),
                 packed.take(pa.array(row))], names=["vec_id", "cell", "packed"])
    return run


def _solve(kind: str, k: int, exact: bool):
    def run(key: tuple, queries: pa.Table, data: pa.Table) -> pa.Table:
        """The k best data rows of one block for each query, ties to the smaller vec_id."""
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(data):
            data = data.sort_by("vec_id")
            q, x = (np.frombuffer(b"".join(t["packed"].to_pylist()), kind).reshape(len(t), -1)
                    .astype(float if exact else np.int64) for t in (queries, data))
            ask, ids = queries["vec_id"].to_numpy(), data["vec_id"].to_numpy()
            for at in range(0, len(q), 64):
                score = (q[at:at + 64] @ x.T).astype(np.int64)
                best = np.argsort(-score, axis=1, kind="stable")[:, :k + 1]
                row = np.repeat(np.arange(len(best)), best.shape[1])
                column = best.ravel()
                other = ids[column] != ask[at:at + 64][row]
                out["query_id"].append(ask[at:at + 64][row][other])
                out["vec_id"].append(ids[column][other])
                out["score"].append(score[row, column][other])
        return pa.table({n: pa.array(np.concatenate(v) if v else [], pa.int64()) for n, v in out.items()})
    return run


def top_matches(vectors: DataFrame, query_every: int = 50, k: int = 5, pivots: int = PIVOTS,
                witnesses: int = WITNESSES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k other rows of highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers), one row per
    vec_id; queries are the rows whose vec_id ``query_every`` divides.  Ties go to the
    smaller vec_id; with fewer than k other rows, all are returned.  The
    ``witnesses`` vectors drawn only steer which rows travel; results are exact
    whatever they are.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = written(vectors)
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(witnesses).collect()
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shape = vectors.agg(F.max(F.size("vector")).alias("width"), F.count(F.lit(1)).alias("rows"),
                        F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")).first()
    largest = shape["largest"] or 0
    kind = next((t for t in ("int16", "int32") if largest <= np.iinfo(t).max), "int64")
    exact = largest ** 2 * max(1, shape["width"]) < 2 ** 53
    sample = np.zeros((len(drawn), shape["width"]))
    for i, r in enumerate(drawn):
        sample[i, :len(r["vector"])] = r["vector"]
    centres = sample[:pivots]
    placed = written(vectors.mapInArrow(
        _place(np.array([r["vec_id"] for r in drawn]), sample, centres, kind, query_every, k),
        "vec_id long, asks boolean, cell long, distance double, floor double, packed binary"))
    groups = placed.filter("asks").groupBy("cell").agg(
        F.max("distance").alias("radius"), F.min("floor").alias("floor"), F.count(F.lit(1)).alias("n")).collect()
    if not groups:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    cells = np.array([g["cell"] for g in groups])
    blocks, parts = 1 + shape["rows"] // BLOCK_ROWS, 1 + max(g["n"] for g in groups) // QUERY_ROWS
    data = placed.select("vec_id", "packed").mapInArrow(
        _send(cells, centres, np.array([g["radius"] for g in groups]), np.array([g["floor"] for g in groups]), kind),
        "vec_id long, cell long, packed binary") \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    queries = placed.filter("asks").select("vec_id", "cell", "packed") \
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ["cell", "part", "block"]
    best = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(
        _solve(kind, k, exact), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_matches(scaled_vectors(read_table(spark, data_dir, "embeddings")))
