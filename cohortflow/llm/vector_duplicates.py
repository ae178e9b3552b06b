"""Find near copies among labelled vectors by an inverted multi-index.

Each half of a vector has a codebook of its own; the pairs of codewords form a grid of
cells.  A vector is stored in its nearest cell and visits others in the order of their
distance, by a multi-sequence traversal of the two sorted codeword lists.  The traversal
ends at the distance within which simulated pairs just at the threshold find each other
with the target recall.  Vectors that meet are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from .components import components
from .tables import keep

SAMPLE_ROWS, SAMPLE_BYTES = 20_000, 64 << 20
"""The codebooks are fitted to about so many vectors, fewer if these would take more memory."""

CELL_ROWS = 32
"""Vectors of the largest label that an average cell should hold."""

SHARD_BYTES, SHARD_ROWS = 32 << 20, 1_000
"""Vectors, as doubles, that one comparing task holds of each block, and their least number."""

ROW_LIMIT = 2_000_000


@dataclass(frozen=True)
class GridIndex:
    """Two codebooks, the reach of a traversal, and the number of shards along each side."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float
    sides: int

    def distances(self, units: np.ndarray) -> list[np.ndarray]:
        """Squared distances to the codewords of each half, beyond those to the nearest."""
        width = sum(b.shape[1] for b in self.books)
        # Vectors of another length are cut or filled up; that never moves near ones apart.
        units = np.pad(units[:, :width], ((0, 0), (0, max(0, width - units.shape[1]))))
        halves = np.split(units, [self.books[0].shape[1]], axis=1)
        far = [(b**2).sum(axis=1) - 2 * h @ b.T for h, b in zip(halves, self.books)]
        return [d - d.min(axis=1, keepdims=True) for d in far]

    def home(self, distances: list[np.ndarray]) -> np.ndarray:
        return distances[0].argmin(axis=1) * len(self.books[1]) + distances[1].argmin(axis=1)

    def traverse(self, distances: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All (vector, cell) visits, nearest cells first, for all vectors at once.

        For every codeword of the first half a pointer runs along the sorted codewords
        of the second; each step takes the nearest open cell of each vector.
        """
        orders = [np.argsort(d, axis=1, kind="stable") for d in distances]
        first, second = (np.take_along_axis(d, o, axis=1) for d, o in zip(distances, orders))
        second = np.pad(second, ((0, 0), (0, 1)), constant_values=np.inf)
        live = np.arange(len(first))
        pointer, cost = np.zeros(first.shape, np.int64), first + second[:, :1]
        owners, cells = [], []
        while len(live):
            row = np.arange(len(live))
            best = cost.argmin(axis=1)
            open_ = cost[row, best] <= self.reach
            if not open_.all():
                live, pointer, cost, best = live[open_], pointer[open_], cost[open_], best[open_]
                row = np.arange(len(live))
            place = pointer[row, best]
            owners.append(live)
            cells.append(orders[0][live, best] * len(self.books[1]) + orders[1][live, place])
            pointer[row, best] = place + 1
            cost[row, best] = first[live, best] + second[live, place + 1]
        return np.concatenate(owners), np.concatenate(cells)

    def shard(self, cells: np.ndarray) -> np.ndarray:
        """The shard of each cell; codewords are in an order that keeps near ones together."""
        a, b = np.divmod(cells, len(self.books[1]))
        return a * self.sides // len(self.books[0]) * self.sides + b * self.sides // len(self.books[1])


def unit_vectors(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as rows of length 1 in double precision, and which are usable.

    NULL, empty and zero vectors, and those with a NULL or non-finite component, are not.
    """
    sizes = np.asarray(lists.value_lengths().fill_null(0))
    values = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    usable = np.isfinite(out).all(axis=1)
    out[~usable] = 0
    largest = np.abs(out).max(axis=1, initial=0, keepdims=True)
    usable &= largest[:, 0] > 0
    out /= np.where(largest > 0, largest, 1)
    out /= np.where(usable, np.sqrt((out**2).sum(axis=1)), 1)[:, None]
    return out, usable


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """``size`` centres by Lloyd's algorithm, in the order of their main direction."""
    book = points[rng.choice(len(points), size, replace=False)]
    for _ in range(12):
        nearest = ((book**2).sum(axis=1) - 2 * points @ book.T).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.stack([np.bincount(nearest, column, size) for column in points.T], axis=1)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    main = np.linalg.svd(book - book.mean(axis=0), full_matrices=False)[2][0]
    return book[np.argsort(book @ main)]


def fit_index(sample: np.ndarray, largest: int, threshold: float, recall: float, shard_rows: int) -> GridIndex:
    """An index for labels of up to ``largest`` vectors, fitted to a sample of unit vectors."""
    rng = np.random.default_rng(7)
    size = min(math.ceil(math.sqrt(largest / CELL_ROWS)), max(1, len(sample) // 8))
    half = max(1, sample.shape[1] // 2)
    books = tuple(
        _codebook(part, size, rng) if part.shape[1] else np.zeros((1, 0)) for part in (sample[:, :half], sample[:, half:])
    )
    sides = min(size, math.ceil(math.sqrt(largest / shard_rows)))
    index = GridIndex(books, 0.0, sides)
    # Partners just at the threshold, in random directions: how far apart do their cells lie?
    apart = rng.standard_normal(sample.shape)
    apart -= (apart * sample).sum(axis=1, keepdims=True) * sample
    apart /= np.maximum(np.sqrt((apart**2).sum(axis=1, keepdims=True)), 1e-12)
    partners = threshold * sample + math.sqrt(max(0.0, 1 - threshold**2)) * apart
    own, other = index.distances(sample), index.distances(partners)
    row = np.arange(len(sample))

    def cost(distances: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
        a, b = np.divmod(cells, len(books[1]))
        return distances[0][row, a] + distances[1][row, b]

    either = np.minimum(cost(own, index.home(other)), cost(other, index.home(own)))
    return GridIndex(books, float(np.quantile(either, recall, method="higher")), sides)


def _compare(rows: pa.Table, threshold: float) -> pa.Table:
    """row, links and root of the vectors of one group that have a near copy in it.

    A pair counts once: where the earlier row visits the later one's cell, or else where
    the later visits the earlier.  With two blocks only pairs across them count.
    """
    rows = rows.combine_chunks().sort_by("row")
    column = lambda name: rows[name].combine_chunks().to_numpy(zero_copy_only=False)
    ids, homes, copies, block, stored = (column(c) for c in ("row", "home", "copies", "block", "stored"))
    units, _ = unit_vectors(rows["vector"].combine_chunks())
    visited = rows["visited"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), np.asarray(visited.value_lengths()))  # visits to all shards
    visits = visited.flatten().to_numpy()
    by_cell = np.argsort(visits, kind="stable")
    sorted_visits = visits[by_cell]
    cells_of_all = int(max(visits.max(initial=0), homes.max(initial=0))) + 1
    known = np.sort(owner * cells_of_all + visits)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    across = block.min() != block.max()
    members = np.flatnonzero(stored)
    members = members[np.argsort(homes[members], kind="stable")]
    for inside in np.split(members, np.flatnonzero(np.diff(homes[members])) + 1):
        if not len(inside):
            continue
        low, high = np.searchsorted(sorted_visits, [homes[inside[0]], homes[inside[0]] + 1])
        visitors = np.sort(owner[by_cell[low:high]])
        step = max(1, (1 << 22) // len(inside))
        for begin in range(0, len(visitors), step):
            some = visitors[begin : begin + step]
            near = units[some] @ units[inside].T >= threshold
            near &= some[:, None] != inside
            if across:
                near &= block[some][:, None] != block[inside]
            for v in np.flatnonzero(near.any(axis=1)):
                found = inside[near[v]]
                # The pair belongs to the earlier row's visit, if it makes one.
                earlier = found < some[v]
                if earlier.any():
                    keys = found[earlier] * cells_of_all + homes[some[v]]
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    found = np.concatenate([found[~earlier], found[earlier][known[at] != keys]])
                    if not len(found):
                        continue
                links[some[v]] += copies[found].sum()
                links[found] += copies[some[v]]
                roots = np.append(root[found], root[some[v]])
                if (roots != roots[0]).any():
                    roots = np.unique(roots)
                    root[np.isin(root, roots)] = roots[0]
    linked = np.flatnonzero(links)
    return pa.table({"row": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def near_duplicate_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
    recall: float = 0.999,
) -> DataFrame:
    """Links and component of every vector among those with the same label.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``threshold``; about the share ``recall`` of the links is found,
    and none below the threshold.  Returns one row per vector: vec_id, n_links (vectors
    linked to it directly), component_id (the smallest id that links lead to, its own
    included) and kept (whether the two ids are equal).  Vectors that are NULL, empty or
    zero or hold a NULL or non-finite component, and those without a label, have no links;
    nor have vectors of different length.  Repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    chosen = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = (
        F.col("label").isNotNull()
        & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = keep(
        chosen.select(
            F.monotonically_increasing_id().alias("row"),
            "vec_id",
            F.when(F.coalesce(usable, F.lit(False)), F.struct("label", F.size("vector").alias("length"))).alias("kind"),
            "vector",
        ),
        "vectors",
    )
    # Equal vectors form one class, and only its first row is compared.
    digest = ["kind", "digest_a", "digest_b"]
    signed = rows.where("kind is not null").select(
        "row", "kind", F.xxhash64("vector").alias("digest_a"), F.xxhash64(F.lit(1), "vector").alias("digest_b")
    )
    classes = signed.groupBy(*digest).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = keep(
        signed.join(broadcast_if_small(classes, ROW_LIMIT), digest).select("row", "first", "copies"), "equal-vectors"
    )
    firsts = (
        rows.where("kind is not null")
        .join(broadcast_if_small(copies, ROW_LIMIT), "row", "left")
        .where("first is null or first = row")
        .select("row", "kind", "vector", F.coalesce("copies", F.lit(1)).alias("copies"))
    )
    sizes = firsts.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    total, largest, longest = sizes.agg(F.sum("n"), F.max("n"), F.max("kind.length")).first()
    linked = spark.createDataFrame([], "first long, links long, root long")
    if total and largest > 1:
        wanted = max(1, min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * longest)))
        some = firsts.where(F.pmod(F.xxhash64("row"), F.lit(max(1, total // wanted))) == 0).select("vector")
        sample, _ = unit_vectors(some.limit(2 * wanted).toArrow()["vector"].combine_chunks())
        if not len(sample):
            sample, _ = unit_vectors(firsts.select("vector").limit(wanted).toArrow()["vector"].combine_chunks())
        shard_rows = max(SHARD_ROWS, SHARD_BYTES // (8 * longest))
        linked = _linked(firsts, fit_index(sample, largest, threshold, recall, shard_rows), threshold, shard_rows)
    found = (
        rows.select("row", "vec_id")
        .join(broadcast_if_small(copies, ROW_LIMIT), "row", "left")
        .withColumn("first", F.coalesce("first", "row"))
        .join(broadcast_if_small(linked, ROW_LIMIT), "first", "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("root", "first").alias("root"),
        )
    )
    smallest = found.where("n_links > 0").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("n_links") > 0, F.col("smallest")).otherwise(F.col("vec_id"))
    return found.join(broadcast_if_small(smallest, ROW_LIMIT), "root", "left").select(
        "vec_id", "n_links", component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def _linked(firsts: DataFrame, index: GridIndex, threshold: float, shard_rows: int) -> DataFrame:
    """first, links and root of the vectors that are linked to a different one."""

    def place(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 2048):
                batch = whole.slice(begin, 2048)
                distances = index.distances(unit_vectors(batch.column("vector"))[0])
                home = index.home(distances)
                owners, cells = index.traverse(distances)
                order = np.lexsort((cells, owners))
                owners, cells = owners[order], cells[order]
                bounds = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
                visited = pa.ListArray.from_arrays(pa.array(bounds), pa.array(cells))
                # One row for each shard that a vector visits.
                visits = np.unique(np.stack([owners, index.shard(cells)]), axis=1)
                at = pa.array(visits[0])
                yield pa.RecordBatch.from_pydict(
                    {c: batch.column(c).take(at) for c in ("row", "kind", "vector", "copies")}
                    | {
                        "home": home[visits[0]],
                        "shard": visits[1],
                        "stored": visits[1] == index.shard(home)[visits[0]],
                        "visited": visited.take(at),
                    }
                )

    types = {f.name: f.dataType.simpleString() for f in firsts.schema}
    columns = ", ".join(f"{c} {types[c]}" for c in ("row", "kind", "vector", "copies"))
    placed = firsts.mapInArrow(place, f"{columns}, home long, shard long, stored boolean, visited array<long>")
    placed = keep(placed, "placed-vectors")
    # Shards beyond one task's share are compared block by block.
    blocks = (
        placed.groupBy("kind", "shard")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("kind", "shard", F.ceil(F.col("n") / shard_rows).cast("int").alias("blocks"))
    )
    low, high = F.least("block", "against"), F.greatest("block", "against")
    dealt = (
        placed.join(broadcast_if_small(blocks, ROW_LIMIT), ["kind", "shard"])
        .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
        .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("kind", "shard", low.alias("low"), high.alias("high"), "row", "vector", "copies", "home", "stored", "visited", "block")
    )
    compared = keep(
        dealt.groupBy("kind", "shard", "low", "high").applyInArrow(
            lambda rows: _compare(rows, threshold), "row long, links long, root long"
        ),
        "near-vectors",
    )
    links = compared.groupBy("row").agg(F.sum("links").alias("links"))
    roots = components(compared.select(F.col("row").alias("node"), F.col("root").alias("other")))
    return links.join(roots.withColumnRenamed("node", "row"), "row", "left").select(
        F.col("row").alias("first"), "links", F.coalesce("root", "row").alias("root")
    )
