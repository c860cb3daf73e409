"""Approximate nearest neighbours by multiprobe p-stable hashing, ranked by inner product.

A table cuts some random projections of the vectors into equal steps; a cell holds the
vectors that fall on the same steps. A query visits cells in the order of its
estimated chance to find a neighbour there, until the chances add up. Cells from all
tables give candidates, whose inner products are then computed exactly. Queries that find
too few vectors, or only ones farther away than expected, go on to further and larger cells.

Cells are small, a dozen vectors each, so that a query can leave many out. Those that share
their first steps form a group, which one task compares: a query is sent there once, with a
list of the cells that it visits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.session import freeze

TABLES = 4
#: Share of the true neighbours to aim for, and vectors that a cell and a group of cells should have.
AIM = 0.95
CELL = 12
GROUP = 4096
#: Vectors that the index is fitted on; members and visitors of a group that one task compares.
SAMPLE = 4096
SLICE = 8192
VISITORS = 65536
#: A projection has four steps. Of vectors that point anywhere, each holds a quarter.
STEP = 0.6745
#: Inner products from matrix products are this exact; the final ones are summed in one fixed order.
SLACK = 1e-9

_GRID = np.linspace(-8, 8, 4001)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


@dataclass
class Index:
    """Random projections, and what a sample tells about neighbours."""

    projections: np.ndarray  # table, projection, dimension + 1
    leading: int  # projections that tell groups apart
    longest: float  # the greatest norm of all vectors
    cosine: float  # how close to a query its neighbours are expected

    def coarser(self) -> Index:
        """The index with one projection less in every table, and so with larger cells; at last one cell of all."""
        left = self.projections[:, :-1]
        return replace(self, projections=left if left.shape[1] else left[:1])

    @property
    def inner(self) -> int:
        """Bits of a cell's number that tell it from others of its group."""
        return 2 * max(0, self.projections.shape[1] - self.leading)

    def projected(self, vectors: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Where vectors of length one lie on every projection: (table, vector, projection)."""
        return np.einsum("tpd,nd->tnp", self.projections, np.column_stack([vectors, rest]))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table. A last coordinate makes all vectors equally long."""
        scaled = vectors / self.longest
        at = self.projected(scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1))))
        steps = np.clip(np.floor(at / STEP), -2, 1).astype(np.int64) + 2
        return steps @ 4 ** np.arange(steps.shape[2])[::-1]

    def probes(self, queries: np.ndarray, cosines: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each table (query, cell) with the cells to visit: those where success is likeliest.

        ``cosines``: how close to each query its neighbours are expected. A neighbour lies that
        share of the way along the query, and anywhere beside it.
        """
        edges = np.array([-np.inf, -STEP, 0, STEP, np.inf])
        at = self.projected(queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries)))
        beside = np.maximum(0.05, np.sqrt(1 - cosines**2))
        steps = np.diff(np.interp((edges - (at * cosines[:, None])[..., None]) / beside[:, None, None], _GRID, _NORMAL), axis=-1)
        wanted = 1 - (1 - AIM) ** (1 / len(self.projections))
        for table in steps:
            chances = np.ones((len(queries), 1))
            for projection in range(table.shape[1]):
                chances = (chances[:, :, None] * table[:, projection, None, :]).reshape(len(queries), -1)
            best = np.argsort(-chances, axis=1, kind="stable")
            before = np.cumsum(np.take_along_axis(chances, best, 1), axis=1) - np.take_along_axis(chances, best, 1)
            visited = np.zeros(chances.shape, bool)
            np.put_along_axis(visited, best, before < wanted, 1)
            yield np.nonzero(visited)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has numbers in all places and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def fit(vectors: DataFrame, seed: int = 7) -> Index | None:
    """Fit an index to usable vectors (id, vector) of one length; None without any.

    Up to SAMPLE vectors, those of least id hash, go to the calling program. They tell at which
    distance neighbours lie, so that queries visit as many cells as the data need.
    """
    count, longest = vectors.agg(F.count("*"), F.max(_norm("vector"))).first()
    if not count:
        return None
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toArrow()
    sample = _matrix(rows["vector"])[np.unique(rows["id"].to_numpy(), return_index=True)[1]]
    projections = min(8, max(1, round(math.log(max(1, count / CELL), 4))))
    leading = max(0, round(math.log(max(1, count / GROUP), 4)))
    shape = (TABLES, projections, sample.shape[1] + 1)
    some = sample[::16] / np.linalg.norm(sample[::16], axis=1)[:, None]
    near = np.sort(-some @ sample.T / longest, axis=1)  # the first is the query's own
    rank = min(len(sample) - 1, max(1, math.ceil(20 * len(sample) / count)))
    cosine = min(1.0, max(0.0, -float(np.quantile(near[:, rank], 0.9))))
    return Index(np.random.default_rng(seed).standard_normal(shape), leading, longest * (1 + 1e-12), cosine)


def _top(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    ordered = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _compared(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """(query_id, found, compared): each query's k best among the vectors of the cells that it visits, of those that reach its floor.

    ``found`` lists scores, negated to sort by, and ids; ``compared`` counts the vectors looked at.
    """
    held = held.sort_by("cell")
    ids, vectors, cells = held["id"].to_numpy(), _matrix(held["vector"]), held["cell"].to_numpy()
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    ends = np.append(starts[1:], len(cells))
    tables = []
    size = max(1, 2**23 // max(1, len(ids)))
    for part in (asked.slice(i, size) for i in range(0, asked.num_rows, size)):
        query_ids, queries, least = part["id"].to_numpy(), _matrix(part["vector"]), part["floor"].to_numpy()
        visits = part["cells"].combine_chunks()
        visitors, visited = np.repeat(np.arange(len(queries)), visits.value_lengths().to_numpy()), visits.flatten().to_numpy()
        order = np.argsort(visited, kind="stable")
        visitors, visited = visitors[order], visited[order]
        rough, compared = np.full((len(queries), len(ids)), -np.inf), np.zeros(len(queries), np.int64)
        for start, end, first, last in zip(starts, ends, np.searchsorted(visited, cells[starts]), np.searchsorted(visited, cells[starts], "right")):
            rows = visitors[first:last]
            rough[rows, start:end] = queries[rows] @ vectors[start:end].T
            compared[rows] += end - start
        rough[query_ids[:, None] == ids] = -np.inf
        if len(vectors) > k:
            least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k] - SLACK)
        row, other = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
        exact = np.concatenate([np.empty(0), *((queries[row[i : i + 65536]] * vectors[other[i : i + 65536]]).sum(1) for i in range(0, len(row), 65536))])
        best = _top(row, ids[other], exact, k)
        pairs = pa.StructArray.from_arrays([pa.array(-exact[best]), pa.array(ids[other[best]])], ["less", "id"])
        bounds = np.searchsorted(row[best], np.arange(len(queries) + 1))
        tables.append(pa.table({"query_id": query_ids, "found": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs), "compared": compared}))
    return pa.concat_tables(tables)


def _visited(rows: DataFrame, asked: DataFrame, index: Index, k: int) -> DataFrame:
    """(query_id, found, compared): the best k vectors of every group of cells that a query visits.

    ``asked`` has the queries (id, vector), how close their neighbours are expected (cosine)
    and the inner product that these surely reach (floor).
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for table, cell in enumerate(index.cells(_matrix(batch["vector"]))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(cell), table, np.int32)), pa.array((cell >> index.inner).astype(np.int32)), pa.array(cell.astype(np.int32)), batch["id"], batch["vector"]],
                        ["t", "part", "cell", "id", "vector"],
                    )

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, 2**20 >> 2 * index.projections.shape[1])
        for batch in (whole.slice(i, size) for whole in batches for i in range(0, whole.num_rows, size)):
            for table, (query, cell) in enumerate(index.probes(_matrix(batch["vector"]), batch["cosine"].to_numpy())):
                part = cell >> index.inner
                starts = np.flatnonzero((np.diff(query, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
                cells = pa.ListArray.from_arrays(pa.array(np.append(starts, len(cell)), pa.int32()), pa.array(cell.astype(np.int32)))
                row = pa.array(query[starts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), table, np.int32)), pa.array(part[starts].astype(np.int32)), cells, batch["id"].take(row), batch["vector"].take(row), batch["floor"].take(row)],
                    ["t", "part", "cells", "id", "vector", "floor"],
                )

    kind = rows.schema["vector"].dataType.simpleString()
    held = rows.select("id", "vector").mapInArrow(members, f"t int, part int, cell int, id long, vector {kind}")
    # A full group is dealt to slices, and its visitors see each of them. Many visitors come in several crowds.
    crowds = 1 + asked.count() // VISITORS
    asked = asked.select("id", "vector", "cosine", "floor").mapInArrow(visits, f"t int, part int, cells array<int>, id long, vector {kind}, floor double")
    sizes = freeze(held.groupBy("t", "part").agg(F.ceil(F.count("*") / F.lit(SLICE)).cast("int").alias("slices")))
    held = held.join(sizes, ["t", "part"]).withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
    held = held.withColumn("crowd", F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))))
    asked = asked.join(sizes, ["t", "part"]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    asked = asked.withColumn("crowd", F.pmod(F.xxhash64("id"), F.lit(crowds)).cast("int"))

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        return _compared(queries, others, k) if queries.num_rows and others.num_rows else nothing

    lists = "query_id long, found array<struct<less double, id long>>, compared long"
    pair = pa.struct([("less", pa.float64()), ("id", pa.int64())])
    nothing = pa.schema([("query_id", pa.int64()), ("found", pa.list_(pair)), ("compared", pa.int64())]).empty_table()
    keys = ["t", "part", "slice", "crowd"]
    return asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInArrow(compare, lists)


def _merged(found: DataFrame, k: int) -> DataFrame:
    """One row for each query, with the k best of all that was found for it."""
    # The same id from several tables has the same score, and so stands side by side.
    merged = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"), F.sum("compared").alias("compared"))
    once = F.transform(F.array("found"), lambda s: F.filter(s, lambda x, i: (i == 0) | (x.id != F.get(s, F.greatest(i - 1, F.lit(0))).id)))[0]
    return merged.select("query_id", F.slice(once, 1, k).alias("found"), "compared")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score, compared): the k vectors found with the largest inner product with each query.

    Queries are the rows of ``vectors`` where ``is_query`` holds; a query isn't its own neighbour.
    Each gets k vectors if there are so many. Ties go to the smaller id. Vectors that are null or
    zero, or hold nulls or numbers that aren't finite, take no part; nor do null ids. The others
    must be of one length. Rows that repeat an id count once. ``compared`` tells how many inner
    products the query took, those that several tables gave included.
    """
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    index = fit(rows)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double, compared long")
    asked = rows.filter("asks").select("id", "vector", F.lit(index.cosine).alias("cosine"), F.lit(float("-inf")).alias("floor"))
    found = freeze(_merged(_visited(rows, asked, index, k), k))
    while index.projections.shape[1]:
        # Whoever has k vectors knows how close the k nearest are at least, and looks that far once.
        last = -F.get("found", F.lit(k - 1))["less"]
        cosine = F.greatest(F.lit(0.0), F.least(F.lit(1.0), last / (_norm("vector") * index.longest)))
        again = asked.join(found, F.col("id") == F.col("query_id"), "left").filter(last.isNull() | (cosine < F.col("cosine") - SLACK))
        asked = freeze(again.select("id", "vector", F.when(last.isNull(), 0.0).otherwise(cosine).alias("cosine"), F.coalesce(last - SLACK, F.lit(float("-inf"))).alias("floor")))
        if asked.isEmpty():
            break
        index = index.coarser()
        found = freeze(_merged(found.union(_visited(rows, asked, index, k)), k))
    ranked = found.select("query_id", "compared", F.posexplode("found").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.id", (-F.col("hit.less")).alias("score"), "compared")
