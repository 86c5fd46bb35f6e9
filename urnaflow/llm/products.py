"""Exact search for the vectors with the largest inner products.

Candidates are grouped by length, longest first.  With the k-th best product that a
query has so far, each group needs a certain cosine to offer anything better, since
none of its vectors is longer than its first.  The needed cosine decides how the
group is searched for that query:

* above 1, nothing in it or after it can qualify, and it is skipped;
* near 1, the query's largest coordinates say in which range a candidate's must
  lie, and only those in the range are multiplied;
* below that, only candidates that are long enough are multiplied.

Every product that counts is computed in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnaflow.llm.shared import send_code

#: Queries that a task holds at once, and the candidates it compares at a time.
QUERIES, BUCKET = 65_536, 4096
#: Shares that the candidates are dealt into; each gives every query its best ones.
SHARES = 48
#: From this cosine on, coordinates are used; so many of a query's largest.
STEEP, FOCUS = 0.9, 3
#: Products to this size are exact in 64-bit floats.
EXACT = 2.0**53
#: What rounding may add to a cosine or a coordinate.
SLACK = 1e-9


class _Best:
    """The best products of a block of queries, while candidates pass by from
    the longest to the shortest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.unit = vectors / np.where(self.lengths, self.lengths, 1)[:, None]
        self.focus = np.argsort(-np.abs(self.unit), axis=1)[:, :FOCUS]
        self.found = np.empty((3, 0), np.int64)  # query, product, candidate
        # Product and candidate in the k-th place; what follows them is of no use.
        self.floor = np.full(len(ids), -np.inf)
        self.last = np.full(len(ids), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries with a bucket of candidates, longest first."""
        lengths = np.linalg.norm(vectors, axis=1)
        if lengths[0] * self.lengths.max() >= EXACT:
            raise ValueError("vectors are too long for exact products")
        reach = np.maximum(self.lengths * lengths[0], SLACK)
        needed = self.floor / reach
        steep = np.flatnonzero((needed > STEEP) & (needed <= 1 + SLACK))
        new = [*self._by_length(np.flatnonzero(needed <= STEEP), ids, vectors, lengths),
               *(self._by_coordinates(steep, needed, ids, vectors, lengths) if len(steep) else [])]
        if new:
            merged = np.concatenate((self.found, *new), axis=1)
            merged = merged[:, np.lexsort((merged[2], -merged[1], merged[0]))]
            place = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
            self.found = merged[:, place < self.k]
            query, self.floor[query], self.last[query] = merged[:, place == self.k - 1]

    def _by_length(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   lengths: np.ndarray) -> Iterator[np.ndarray]:
        shortest = np.maximum(self.floor[queries], 0) / np.maximum(self.lengths[queries], SLACK) * (1 - SLACK)
        upto = np.searchsorted(-lengths, -shortest, side="right")
        order = np.argsort(upto)  # queries that need equally many stand together
        for part in np.array_split(order, len(order) // 512 + 1):
            if len(part):
                stop = upto[part].max()
                yield self._better(queries[part], vectors[:stop], ids[:stop])

    def _by_coordinates(self, queries: np.ndarray, needed: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                        lengths: np.ndarray) -> Iterator[np.ndarray]:
        unit = vectors / np.maximum(lengths, SLACK)[:, None]
        order = np.argsort(unit, axis=0)
        ranked = np.take_along_axis(unit, order, axis=0)
        for query in queries:
            cosine, own = min(needed[query], 1.0), self.unit[query, self.focus[query]]
            # Two unit vectors at that cosine differ in a coordinate by no more than this.
            aside = np.sqrt((1 - cosine**2) * np.maximum(1 - own**2, 0)) + SLACK**0.5
            low, high = np.minimum(own, own * cosine) - aside, np.maximum(own, own * cosine) + aside
            spans = [(np.searchsorted(ranked[:, c], x), np.searchsorted(ranked[:, c], y, side="right"), c)
                     for c, x, y in zip(self.focus[query], low, high)]
            first, last, c = min(spans, key=lambda span: span[1] - span[0])
            chosen = order[first:last, c]
            yield self._better(np.array([query]), vectors[chosen], ids[chosen])

    def _better(self, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The products that belong among a query's best so far."""
        products = self.vectors[queries] @ vectors.T
        row, column = np.nonzero(products >= self.floor[queries][:, None])
        query, product, candidate = queries[row], products[row, column], ids[column]
        useful = (candidate != self.ids[query]) & ((product > self.floor[query]) | (candidate <= self.last[query]))
        return np.stack((query, product.astype(np.int64), candidate))[:, useful]


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _search(k: int):
    """Rows come sorted by place, in each first the queries, then the candidates
    from the longest to the shortest."""
    def results(best: _Best | None, names: np.ndarray) -> Iterator[pa.RecordBatch]:
        if best is not None and best.found.size:
            query, product, candidate = best.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.ids[query]), pa.array(names[query]), pa.array(candidate), pa.array(product)],
                ["query_id", "copy", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, best, names, waiting, size = None, None, np.empty(0, np.int64), [], 64
        for batch in batches:
            places = batch.column("place").to_numpy()
            starts = np.flatnonzero(np.diff(places, prepend=places[:1] - 1)) if len(places) else []
            for first, last in zip(starts, [*starts[1:], len(places)]):
                part = batch.slice(first, last - first)
                if places[first] != place:
                    yield from results(best, names)
                    place, best, waiting, size = places[first], None, [], 64
                asks = int(np.count_nonzero(part.column("candidate").to_numpy(zero_copy_only=False) == 0))
                if asks:
                    waiting.append(part.slice(0, asks))
                part = part.slice(asks)
                if part.num_rows and best is None and waiting:
                    ids = np.concatenate([b.column("id").to_numpy() for b in waiting])
                    names = np.concatenate([b.column("copy").to_numpy() for b in waiting])
                    best, waiting = _Best(ids, np.concatenate([_vectors(b) for b in waiting]), k), []
                done = 0
                while best is not None and done < part.num_rows:
                    bucket = part.slice(done, size)  # small at first, until every query has a floor
                    best.offer(bucket.column("id").to_numpy(), _vectors(bucket))
                    done, size = done + size, min(2 * size, BUCKET)
        yield from results(best, names)

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """The ``k`` largest inner products (query_id, rank, vec_id, score) of every
    query with the rows of other ids; ties go to the smaller id.

    Vectors hold whole numbers and only those of one dimension are compared.  Rows
    without an id, null or empty vectors and vectors with a null or non-finite
    component take no part.  A query with fewer candidates gets all of them.  Rows
    that repeat ask once, but each is a candidate of its own.  Products from 2**53
    on raise an error."""
    send_code()
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.size(vector).alias("dimension"), F.col(id_col).cast("long").alias("id"), F.xxhash64(vector).alias("copy"),
        vector.alias("vector"), is_query.alias("asks"))
    queries = rows.where("asks").drop("asks")
    # One row for each dimension in use; most collections have one.
    blocks = F.broadcast(queries.groupBy("dimension").count().select(
        "dimension", F.ceil(F.col("count") / QUERIES).cast("int").alias("blocks")))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = min(SHARES, parts)
    every_share, every_block = F.sequence(F.lit(0), F.lit(shares - 1)), F.sequence(F.lit(0), F.col("blocks") - 1)
    asked = (queries.dropDuplicates(["id", "copy"]).join(blocks, "dimension")
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("share", F.explode(every_share)).withColumn("candidate", F.lit(False)))
    offered = (rows.drop("asks").join(blocks, "dimension")
               .withColumn("share", F.pmod(F.hash("id"), F.lit(shares)))
               .withColumn("block", F.explode(every_block)).withColumn("candidate", F.lit(True)))
    # A place is one block of queries with one share of the candidates.
    place = F.col("dimension").cast("long") * (1 << 32) + F.col("block") * shares + F.col("share")
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    met = asked.unionByName(offered).select(place.alias("place"), "candidate", "id", "copy", "vector", size.alias("size"))
    best = (met.repartitionById(parts, F.pmod("place", F.lit(parts)).cast("int"))
            .sortWithinPartitions("place", "candidate", F.desc("size")).drop("size")
            .mapInArrow(_search(k), "query_id long, copy long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
