"""Exact search for the largest inner products, with vectors grouped by length.

Each task sorts its vectors by length and cuts them into buckets of similar length. For a query
and a bucket, the products found so far say how small the angle of a better vector must be. If
that is a narrow angle, only vectors whose strongest coordinates fit it are multiplied; otherwise
only those that are long enough. Both rules leave out nothing that could be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.staging import staged

# Queries that are searched for at once; this many bytes go to every task.
QUERY_BYTES = 16 << 20
# Queries that are multiplied with a bucket at once.
QUERY_ROWS = 1024
# Vectors in a bucket, and the length of its shortest one as a share of the longest.
BUCKET_ROWS, BUCKET_SPREAD = 2048, 0.9
# Cosines from this one on are narrow enough to look at coordinates, and at how many of them.
NARROW, COORDINATES = 0.9, 3
# Products below this are exact as floating-point numbers.
EXACT = float(1 << 53)
# Room for rounding in comparisons of lengths and angles.
SLACK = 1e-9


def matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """Rows of whole numbers as a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(rows.astype(np.float64)).sum(axis=1))


class Best:
    """The best ``k`` products of each query so far: largest first, ties by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.full = np.zeros(queries, dtype=bool)
        self.least = np.zeros(queries, dtype=np.int64)
        self.last_id = np.zeros(queries, dtype=np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        better = ~self.full[query] | (score > self.least[query]) | ((score == self.least[query]) & (ids < self.last_id[query]))
        if not better.any():
            return
        query, score, ids = (np.concatenate([old, new[better].astype(np.int64)]) for old, new in
                             ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = (x[rank < self.k] for x in (order, query, rank))
        self.query, self.score, self.id = query, score[order], ids[order]
        last = rank == self.k - 1
        self.full[query[last]] = True
        self.least[query[last]], self.last_id[query[last]] = self.score[last], self.id[last]


def search_bucket(best: Best, queries: np.ndarray, query_ids: np.ndarray, far: np.ndarray,
                  rows: np.ndarray, ids: np.ndarray, long: np.ndarray) -> None:
    """Compare a bucket with all queries; ``far`` and ``long`` are the lengths of both, ``long`` descending."""
    exact = far.max() * long[0] < EXACT
    number = np.float64 if exact else np.int64
    bucket = rows.astype(number)
    # The smallest cosine that a better vector in this bucket can have.
    cosine = np.full(len(queries), -np.inf)
    reach = far * long[0]
    some = best.full & (reach > 0)
    cosine[some] = best.least[some] / reach[some]
    cosine[best.full & (reach == 0) & (best.least > 0)] = np.inf
    open_ = cosine <= 1 + SLACK
    narrow = open_ & (cosine >= NARROW)

    broad = np.flatnonzero(open_ & ~narrow)
    for by_length in (broad[at:at + QUERY_ROWS] for at in range(0, len(broad), QUERY_ROWS)):
        need = np.where(best.full[by_length] & (far[by_length] > 0), best.least[by_length] / np.maximum(far[by_length], 1e-300), 0)
        enough = int(np.searchsorted(-long, -(need.min() * (1 - SLACK)), side="right"))
        if enough:
            score = queries[by_length].astype(number) @ bucket[:enough].T
            own = query_ids[by_length][:, None] == ids[None, :enough]
            # Only the k best of a row, and what ties with them, can enter.
            if enough > best.k + 1:
                floor = np.partition(score, enough - best.k - 1, axis=1)[:, enough - best.k - 1]
            else:
                floor = np.full(len(score), -np.inf)
            floor = np.where(best.full[by_length], np.maximum(floor, best.least[by_length]), floor)
            at, column = np.nonzero((score >= floor[:, None]) & ~own)
            best.add(by_length[at], score[at, column], ids[column])

    if narrow.any():
        directions = rows / np.maximum(long, 1e-300)[:, None]
        for q in np.flatnonzero(narrow):
            least, unit = min(1.0, cosine[q]), queries[q] / far[q]
            fits = np.ones(len(rows), dtype=bool)
            for f in np.argsort(-np.abs(unit))[:COORDINATES]:
                spread = np.sqrt((1 - least ** 2) * max(0.0, 1 - unit[f] ** 2)) + SLACK ** 0.5
                # A smaller angle to the query may bring the coordinate nearer to the query's own.
                low, high = min(unit[f] * least, unit[f]) - spread, max(unit[f] * least, unit[f]) + spread
                fits &= (directions[:, f] >= low) & (directions[:, f] <= high)
            found = np.flatnonzero(fits & (ids != query_ids[q]))
            best.add(np.full(len(found), q), bucket[found] @ queries[q].astype(number), ids[found])


def partial_search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The best products in each partition of ``vectors`` (id, vector, length), for one set of queries."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        best = Best(len(queries), k)
        for batch in batches:
            rows = matrix(batch.column("vector"), queries.shape[1])
            wide = np.pad(queries, ((0, 0), (0, rows.shape[1] - queries.shape[1])))
            own, long, far = batch.column("id").to_numpy(), lengths(rows), lengths(wide)
            order = np.argsort(-long, kind="stable")
            rows, own, long = rows[order], own[order], long[order]
            start = 0
            while start < len(rows):
                end = int(np.searchsorted(-long, -long[start] * BUCKET_SPREAD, side="right"))
                end = min(max(end, start + 1), start + BUCKET_ROWS)
                search_bucket(best, wide, query_ids, far, rows[start:end], own[start:end], long[start:end])
                start = end
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.id, best.score)], names=["query", "id", "score"])

    return (vectors.select("id", "vector", "length").sortWithinPartitions(F.desc("length"), "id").select("id", "vector")
            .mapInArrow(search, "query long, id long, score long"))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner products.

    Both have ``id`` (long) and ``vector`` (array of long). Returns query_id, rank (from 1), id and
    score; ties go to the smaller id, and with fewer than ``k`` vectors all are listed. A vector is
    no match for a query with its own id. Rows without an id or a vector, or with a null in it, take
    no part; a shorter vector counts as ending in zeros; repeated rows count each time. Products must fit
    into a long. Queries are searched for in sets of bounded size, each with one pass over the vectors.
    """
    spark = vectors.sparkSession
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (df.select("id", F.col("vector").cast("array<bigint>").alias("vector")).where(usable) for df in (vectors, queries))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    vectors = staged(vectors.withColumn("length", F.sqrt(squares)), "vectors")
    size = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    sets = -(-size["n"] * 8 * (1 + (size["width"] or 0)) // QUERY_BYTES)
    queries = staged(queries.withColumn("turn", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(max(1, sets)))), "queries")
    found = []
    for turn in range(sets):
        some = queries.where(F.col("turn") == turn).select("id", "vector").toArrow().combine_chunks()
        if not some.num_rows:
            continue
        ids, rows = some.column("id").to_numpy(), matrix(some.column("vector").combine_chunks())
        part = staged(partial_search(vectors, ids, rows, k), "products")
        # A query is known by its place in its set, since ids can be repeated.
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        ranked = part.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
        found.append(ranked.where(F.col("rank") <= k).join(names, "query").select("query_id", "rank", "id", "score"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def whole_numbers(vector: F.Column, scale: int = 1024) -> F.Column:
    """Components in steps of 1 / ``scale``, rounded down; null if one is null or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    rows = rows.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    found = largest_products(rows, rows.where(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
