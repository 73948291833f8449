"""Hard negatives: for an anchor and a positive, the rows of other labels that score almost as high.

Rows lie in an inverted multi-index.  Each half of the vectors has a codebook, and a
pair of codewords is a cell.  No row of a cell scores higher than the sum of two
half-scores: the anchor's inner product with the codeword, plus its length times the
codeword's radius (the distance of its farthest row).  A heap visits the cells in the
order of that sum.  A window of scores is certified, and the search for it ends, once
the next sum is below what the window still needs.  So results are exact, however well
or badly the cells separate the rows.

On a cluster a search has two steps.  The first visits the cells with the highest sums
until they hold ``FIRST_ROWS`` rows, which shows what each window needs; the second
goes on from there until all windows are certified.  Visited cells meet their anchors
in blocks of bounded size, however many rows or anchors a cell has.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dumpforge.llm.common import column
from dumpforge.session import stored

#: Rows that the codebooks are fitted on, chosen by a hash of their id. All rows are indexed.
SAMPLE = 20_000
#: Rows that a cell holds on average, and the most codewords of a half.
CELL_ROWS = 4096
MOST_CODEWORDS = 256
#: Rows in the cells that the first step visits.
FIRST_ROWS = 16_384
#: Rows and anchors that are scored at a time.
ROW_BLOCK, ANCHOR_BLOCK = 8192, 4096
#: The part of the positive's score that a negative reaches at least, in hundredths.
LEAST_SHARE = 80
#: Sums up to here are exact in floating point.
_EXACT = 2.0**53
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"
_QUERY = "anchor_id bigint, label bigint, x array<bigint>, windows array<struct<slot:int,low:bigint,high:bigint>>"


def quantized(rows: DataFrame, scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, label, x): every component times ``scale``, rounded down.

    Rows without an id, label or vector, or with a null or non-finite component, are left out.
    """
    vector = column(rows, vector_col)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < inf))
    kept = rows.filter(column(rows, id_col).isNotNull() & column(rows, label_col).isNotNull() & (F.size(vector) > 0) & finite)
    return kept.select(column(rows, id_col).cast("bigint").alias("vec_id"), column(rows, label_col).cast("bigint").alias("label"),
                       F.transform(vector, lambda v: F.floor(v.cast("double") * scale)).alias("x"))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """At most ``size`` centres of the points, by k-means."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(1).permutation(len(distinct))[:size]].astype(float)
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        for i in np.unique(nearest):
            centres[i] = points[nearest == i].mean(axis=0)
    return centres


class Cells:
    """The codebooks, the radius of every codeword and the rows in every cell."""

    def __init__(self, books: list[np.ndarray]):
        self.books = books
        self.radii = [np.zeros(len(b)) for b in books]
        self.rows: dict[int, int] = {}

    def halves(self, x: np.ndarray) -> list[np.ndarray]:
        middle = self.books[0].shape[1]
        return [x[:, :middle].astype(float), x[:, middle:].astype(float)]

    def of_rows(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each row's cell, and its distance from either codeword."""
        distances = [_distances(half, book) for half, book in zip(self.halves(x), self.books)]
        first, second = (d.argmin(axis=1) for d in distances)
        return first * len(self.books[1]) + second, [d.min(axis=1) for d in distances]

    def add(self, cell: int, rows: int, farthest: tuple[float, float]) -> None:
        self.rows[cell] = rows
        for radii, codeword, distance in zip(self.radii, divmod(cell, len(self.books[1])), farthest):
            radii[codeword] = max(radii[codeword], distance)

    def visits(self, x: np.ndarray) -> Iterator[tuple[float, int]]:
        """The cells with rows, by falling bound on the inner products of their rows with ``x``."""
        bounds = [(h[0] @ book.T + np.sqrt((h[0]**2).sum()) * radii) for h, book, radii in zip(self.halves(x[None]), self.books, self.radii)]
        orders = [np.argsort(-b, kind="stable") for b in bounds]
        first, second = ((b[o] + 1 + 1e-9 * abs(b[o])).tolist() for b, o in zip(bounds, orders))
        heap, width = [(-(first[0] + second[0]), 0, 0)], len(second)
        while heap:
            below, i, j = heapq.heappop(heap)
            cell = int(orders[0][i]) * width + int(orders[1][j])
            if cell in self.rows:
                yield -below, cell
            # Each pair of places is reached in one way only: along the second sequence, or down the first at its start.
            if j + 1 < width:
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))


class MultiIndex:
    """All rows of a table (vec_id, label, x) by cell, stored in the shared folder."""

    def __init__(self, spark: SparkSession, rows: DataFrame, sample: int = SAMPLE, cell_rows: int = CELL_ROWS, first_rows: int = FIRST_ROWS):
        self.spark, self.first_rows = spark, first_rows
        chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("x").toArrow()["x"]
        points = _matrix(chosen)
        codewords = min(MOST_CODEWORDS, max(2, ceil(sqrt(rows.count() / cell_rows))))
        middle = (points.shape[1] + 1) // 2
        cells = Cells([codebook(points[:, :middle].astype(float), codewords), codebook(points[:, middle:].astype(float), codewords)])

        def assign(batches):
            for batch in batches:
                if batch.num_rows:
                    cell, (a, b) = cells.of_rows(_matrix(batch["x"]))
                    yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns, pa.array(a), pa.array(b)],
                                                     ["cell", "vec_id", "label", "x", "a", "b"])

        assigned = stored(spark, rows.select("vec_id", "label", "x").mapInArrow(
            assign, "cell bigint, vec_id bigint, label bigint, x array<bigint>, a double, b double"), "multi-index")
        for r in assigned.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("a"), F.max("b")).collect():
            cells.add(r[0], r[1], (r[2], r[3]))
        self.rows, self.cells = assigned.drop("a", "b"), spark.sparkContext.broadcast(cells)

    def search(self, queries: DataFrame, wanted: int, same_label: bool) -> DataFrame:
        """(anchor_id, slot, vec_id, score): for each window of each query its ``wanted`` best rows, all if fewer.

        ``queries`` has anchor_id, label, x, and windows of slot, low and high.  Rows count
        if they have the query's label, or, unless ``same_label``, another one, and not the
        query's id.  Higher scores come first, ties by smaller vec_id.
        """
        queries = stored(self.spark, queries.select("anchor_id", "label", "x", "windows"), "queries")
        found = stored(self.spark, self._scored(queries, True, wanted, same_label), "found")
        needed = (found.groupBy("anchor_id", "slot").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
                  .filter(F.col("n") == wanted).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("needed")))
        raised = F.transform("windows", lambda w: F.struct(
            w["slot"].alias("slot"), F.greatest(w["low"], F.try_element_at("needed", w["slot"])).alias("low"), w["high"].alias("high")))
        more = self._scored(queries.join(needed, "anchor_id", "left").withColumn("windows", raised), False, wanted, same_label)
        return _best(found.unionByName(more), wanted)

    def _scored(self, queries: DataFrame, first: bool, wanted: int, same_label: bool) -> DataFrame:
        cells, first_rows = self.cells, self.first_rows

        def visit(batches):
            own = cells.value
            for batch in batches:
                for start in range(0, batch.num_rows, 64):
                    some = batch.slice(start, 64)
                    query, visited = [], []
                    for i, (x, windows) in enumerate(zip(_matrix(some["x"]), some["windows"].to_pylist())):
                        seen, floor = 0, min((w["low"] for w in windows), default=inf)
                        for bound, cell in own.visits(x):
                            at_first, seen = seen < first_rows, seen + own.rows[cell]
                            if bound < floor or first and not at_first:
                                break
                            if first or not at_first:
                                query.append(i)
                                visited.append(cell)
                    yield pa.RecordBatch.from_arrays([pa.array(visited, pa.int64()), *some.take(pa.array(query, pa.int64())).columns],
                                                     ["cell", "anchor_id", "label", "x", "windows"])

        visits = stored(self.spark, queries.select("anchor_id", "label", "x", "windows").mapInArrow(visit, f"cell bigint, {_QUERY}"), "visits")
        counts = visits.groupBy("cell").count().collect()  # at most one row per pair of codewords
        own = self.cells.value.rows
        parts = F.broadcast(self.spark.createDataFrame(
            [(r["cell"], ceil(own[r["cell"]] / ROW_BLOCK), ceil(r["count"] / ANCHOR_BLOCK)) for r in counts],
            "cell bigint, row_parts int, anchor_parts int"))
        key = ["cell", "row_part", "anchor_part"]
        rows = _dealt(self.rows.join(parts, "cell"), "vec_id", "row_part", "anchor_part").select(*key, "vec_id", "label", "x")
        asking = _dealt(visits.join(parts, "cell"), "anchor_id", "anchor_part", "row_part").select(*key, "anchor_id", "label", "x", "windows")
        scores = rows.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(partial(_score, wanted=wanted, same_label=same_label), _FOUND)
        return _best(scores, wanted)


def _dealt(rows: DataFrame, id_col: str, own: str, other: str) -> DataFrame:
    """Each row in one of its side's parts of the cell, and a copy of it for every part of the other side."""
    part = F.pmod(F.xxhash64(id_col), F.col(f"{own}s")).cast("int").alias(own)
    return rows.select("*", part, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))


def _score(rows: pa.Table, queries: pa.Table, wanted: int, same_label: bool) -> pa.Table:
    """The best rows of a block for each window of each query."""
    found: list[tuple[np.ndarray, ...]] = []
    if rows.num_rows and queries.num_rows:
        x, q = _matrix(rows["x"]), _matrix(queries["x"])
        if np.abs(x.astype(float)).max() * np.abs(q.astype(float)).max() * x.shape[1] < _EXACT:
            x, q = x.astype(float), q.astype(float)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for at in range(0, len(q), 256):
            some = queries.slice(at, 256)
            scores = (q[at:at + 256] @ x.T).astype(np.int64)
            for own, anchor, label, windows in zip(scores, some["anchor_id"].to_pylist(), some["label"].to_pylist(), some["windows"].to_pylist()):
                if not windows:
                    continue
                fits = (own >= min(w["low"] for w in windows)) & (own <= max(w["high"] for w in windows)) & ((labels == label) == same_label)
                near = np.flatnonzero(fits & (ids != anchor))
                near = near[np.lexsort((ids[near], -own[near]))]
                rising = -own[near]
                for w in windows:
                    start = np.searchsorted(rising, -w["high"])
                    best = near[start:min(start + wanted, np.searchsorted(rising, -w["low"], "right"))]
                    found.append((np.full(len(best), anchor), np.full(len(best), w["slot"], dtype=np.int32), ids[best], own[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int64()])],
                    ["anchor_id", "slot", "vec_id", "score"])


def _best(found: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= wanted).drop("place")


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_share: int = LEAST_SHARE, **index) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has vec_id, label and x, integer vectors (see ``quantized``).  The score of a row
    is its inner product with the anchor; it must fit a long, as must ``least_share`` times
    it.  The positives are the best other rows of the anchor's label, and the negatives of a
    positive the best rows of other labels with ``least_share`` to 100 hundredths of its score.
    Ids must be unique: of anchors with one id only one is used, and other rows count each.
    Rows whose vectors are not as long as most are left out.  A positive without such
    negatives, and one that scores below 0, gives no row.
    """
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    rows = rows.filter(F.size("x") == sizes[0]["size"])
    multi_index = MultiIndex(spark, rows, **index)
    anchors = (rows.filter(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "x")).alias("row"))
               .select("anchor_id", "row.*"))
    everything = F.array(F.struct(F.lit(0).alias("slot"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")))
    near = multi_index.search(anchors.withColumn("windows", everything), positives, True)
    numbered = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = stored(spark, near.select("anchor_id", F.row_number().over(numbered).alias("slot"), F.col("vec_id").alias("positive_id"),
                                     F.col("score").alias("positive_score")), "positives")
    low = F.expr(f"({least_share} * positive_score + 99) div 100")
    windows = near.filter("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(
        "slot", low.alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    found = multi_index.search(anchors.join(windows, "anchor_id"), negatives, False)
    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
