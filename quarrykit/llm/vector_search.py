"""Exact top-k search by inner product, with bounds from segment statistics.

Cut two vectors into segments of m components.  The inner product of a segment is
at most m * (mean * mean' + deviation * deviation'), because the deviations from
the means obey the Cauchy-Schwarz inequality.  Sums over few long segments are
cheap and loose, over many short ones dearer and tight.  Going from coarse to fine,
a candidate whose bound falls below the query's k-th best score so far is dropped;
the survivors' products are computed exactly in integers.

The candidates are read once.  The queries lie in blocks in the shared folder, and each task takes its
candidates through one block after the other, so neither grows beyond a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarrykit.llm.hash_arrays import read_array, write_array
from quarrykit.llm.scratch import shared_folder

#: Segments of each resolution, coarse to fine.
LEVELS = (1, 4, 16)
#: Queries searched together, about.
BLOCK = 1024
#: Components of candidates that a task holds while it goes through the queries.
HELD = 4_000_000
#: Candidates compared at once.
CHUNK = 2048


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each row's segments: rows' dot products bound their vectors'."""
    width = -(-x.shape[1] // segments)
    parts = np.zeros((len(x), segments * width))
    parts[:, : x.shape[1]] = x
    parts = parts.reshape(len(x), segments, width)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * np.sqrt(width)


class BestSoFar:
    """The k highest scores of each query, ties to the smaller id; a repeated row counts once.

    Rows are told apart by their id, score and ``prints``, a hash of the vector.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [statistics(vectors, n) for n in LEVELS]
        self.score = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.prints = np.zeros((len(ids), k), np.int64)
        self.compared = 0

    def add(self, ids: np.ndarray, vectors: np.ndarray, prints: np.ndarray) -> None:
        """Look for better matches among these candidates; a query never matches its own id."""
        enough = self.score[:, -1]
        query, row = None, None
        for n, own in zip(LEVELS, self.levels, strict=True):
            other = statistics(vectors, n)
            if query is None:
                bound = own @ other.T
                query, row = np.nonzero(bound * (1 + 1e-9) + 1 >= enough[:, None])
            elif len(query) > len(self.ids) * len(ids) // 4:
                bound = (own @ other.T)[query, row]
                keep = bound + np.abs(bound) * 1e-9 + 1 >= enough[query]
                query, row = query[keep], row[keep]
            else:
                bound = np.einsum("ij,ij->i", own[query], other[row])
                keep = bound + np.abs(bound) * 1e-9 + 1 >= enough[query]
                query, row = query[keep], row[keep]
        keep = self.ids[query] != ids[row]
        query, row = query[keep], row[keep]
        self.compared += len(query)
        score = np.concatenate([np.einsum("ij,ij->i", self.vectors[query[i : i + 65536]], vectors[row[i : i + 65536]])
                                for i in range(0, len(query), 65536)] or [np.zeros(0, np.int64)])
        keep = score >= enough[query]
        query, row, score = query[keep], row[keep], score[keep]
        if not len(query):
            return
        some = np.unique(query)
        query = np.concatenate([query, np.repeat(some, self.k)])
        score = np.concatenate([score, self.score[some].ravel()])
        found = np.concatenate([ids[row], self.found[some].ravel()])
        prints = np.concatenate([prints[row], self.prints[some].ravel()])
        order = np.lexsort((prints, found, -np.maximum(score, -np.iinfo(np.int64).max), query))
        # Free places look alike too, but each of them stays.
        new = found[order] == np.iinfo(np.int64).max
        new[:1] = True
        for x in (query, score, found, prints):
            new[1:] |= np.diff(x[order]) != 0
        query, score, found, prints = (x[order][new] for x in (query, score, found, prints))
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k
        self.score[query[top], place[top]] = score[top]
        self.found[query[top], place[top]] = found[top]
        self.prints[query[top], place[top]] = prints[top]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, shorter vectors filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = (
        column.flatten().to_numpy(zero_copy_only=False))
    return out


def _store_queries(queries: DataFrame, folder: str, width: int, blocks: int) -> None:
    """Write ids and vectors of the queries to the shared folder, in blocks by hash of the id."""

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id").combine_chunks()
        block = table["block"][0].as_py()
        write_array(folder, f"ids-{block}", table["vec_id"].to_numpy())
        write_array(folder, f"vectors-{block}", _matrix(table["embedding"].combine_chunks(), width).ravel())
        return pa.table({"n": [table.num_rows]})

    (queries.distinct().withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
     .groupBy("block").applyInArrow(write, "n bigint").agg(F.sum("n")).collect())


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query, without the query itself.

    Both tables have vec_id (bigint) and embedding (array of bigint, no nulls).  Returns query_id,
    rank, vec_id and score.  Shorter vectors count as filled up with zeros.  Rows equal in both
    columns count once; ties go to the smaller vec_id.
    """
    vectors, queries = vectors.select("vec_id", "embedding"), queries.select("vec_id", "embedding")
    width, many = queries.agg(F.max(F.size("embedding")), F.count("*")).first()
    width = max(width or 0, vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    blocks, folder = -(-many // BLOCK), shared_folder(vectors.sparkSession)
    if blocks:
        _store_queries(queries, folder, width, blocks)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, ...]]]:
        """Ids, vectors and prints of as many candidates as a task holds at once."""
        parts, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                parts.append((part.column(0).to_numpy(), _matrix(part.column(1), width), part.column(2).to_numpy()))
                size += part.num_rows * width
                if size >= HELD:
                    yield parts
                    parts, size = [], 0
        if parts:
            yield parts

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in held(batches):
            for block in range(blocks):
                ids = read_array(folder, f"ids-{block}", "i8")
                if not len(ids):
                    continue
                best = BestSoFar(ids, read_array(folder, f"vectors-{block}", "i8").reshape(-1, width), k)
                for part in parts:
                    best.add(*part)
                query, place = np.nonzero(best.found != np.iinfo(np.int64).max)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), pa.array(best.found[query, place]), pa.array(best.score[query, place]),
                     pa.array(best.prints[query, place])], ["query_id", "vec_id", "score", "print"])

    found = (vectors.withColumn("print", F.xxhash64("embedding"))
             .mapInArrow(compare, "query_id bigint, vec_id bigint, score bigint, print bigint"))
    # A task hands on at most k rows for a query each time that it goes through the queries.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Each component x as floor(1024 * x); vectors that are null or hold a null or non-finite one are left out."""
    good = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return embeddings.where(good).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("embedding"))


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return search(vectors, vectors.where("vec_id % 100 = 0"))
