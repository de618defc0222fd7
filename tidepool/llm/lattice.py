"""Near-duplicate embeddings by hashing to points of the E8 lattice."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidepool.llm.graph import components
from tidepool.llm.storage import stored

THRESHOLD = 0.95
TABLES, PROBES = 8, 4
#: Length of a unit vector's projection, where neighbouring lattice points lie 1.41 apart.
SCALE = 3.5
BALL_ROUNDS = 3
#: Angles closer to a limit than this are settled by the vectors' own cosines.
MARGIN = 1e-6


def nearest_points(places: np.ndarray) -> np.ndarray:
    """The closest point of E8 to each row: all whole or all half coordinates, with an even sum."""

    def even(x: np.ndarray) -> np.ndarray:
        point = np.rint(x)
        off = x - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return point

    whole, half = even(places), even(places - 0.5) + 0.5
    closer = ((places - whole) ** 2).sum(axis=1) <= ((places - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@functools.cache
def shortest_moves() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours."""
    pairs = [(i, a, j, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    moves = np.zeros((len(pairs), 8))
    for move, (i, a, j, b) in zip(moves, pairs, strict=True):
        move[[i, j]] = a, b
    halves = np.array(list(itertools.product((0.5, -0.5), repeat=8)))
    return np.vstack([moves, halves[halves.sum(axis=1) % 2 == 0]])


@functools.cache
def _table(number: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A table's projection of ``size`` dimensions, its shift, and the multipliers that turn a point into a key."""
    random = np.random.default_rng((number, size))
    axes = np.linalg.qr(random.normal(size=(max(8, size), 8)))[0][:size]
    return axes * math.sqrt(max(8, size) / 8), random.random(8) * 2, random.integers(-(2**62), 2**62, 8) | 1


def cell_keys(units: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """For every unit vector and table, the key of its cell, followed by those of the ``probes`` nearest neighbours."""
    found = []
    for number in range(tables):
        axes, shift, multipliers = _table(number, units.shape[1])
        places = units @ axes * scale + shift
        points = nearest_points(places)
        keys = ((2 * points).astype(np.int64) * multipliers).sum(axis=1)[:, None]
        nearest = np.argsort(-(places - points) @ shortest_moves().T, axis=1, kind="stable")[:, :probes]
        steps = ((2 * shortest_moves()).astype(np.int64) * multipliers).sum(axis=1)
        found.append(np.hstack([keys, keys + steps[nearest]]))
    return np.stack(found, axis=1)



def _matrices(*columns: pa.ListArray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The rows of each length, with their unit vectors as one matrix for every column."""
    lengths = columns[0].value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        found = [c.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), size) for c in columns]
        found = [m / np.maximum(np.abs(m).max(axis=1, keepdims=True), np.finfo(float).tiny) for m in found]
        yield rows, [m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), np.finfo(float).tiny) for m in found]


@F.arrow_udf(DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    """The cosine of two vectors of equal length, in double precision."""
    found = np.zeros(len(a))
    for rows, (left, right) in _matrices(a, b):
        found[rows] = (left * right).sum(axis=1)
    return pa.array(found)


def _angle(a: Column | str, b: Column | str) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine(a, b))))


def _first_cells(tables: int, scale: float) -> Callable:
    """A vector's own cells in some tables."""

    @F.arrow_udf("array<bigint>")
    def cells(vectors: pa.Array) -> pa.Array:
        found = np.empty((len(vectors), tables), np.int64)
        for rows, (units,) in _matrices(vectors):
            found[rows] = cell_keys(units, tables, 0, scale)[:, :, 0]
        return pa.ListArray.from_arrays(pa.array(range(0, found.size + 1, tables), pa.int32()), pa.array(found.ravel()))

    return cells


def _usable(vector: str) -> Column:
    """Vectors with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def balls(rows: DataFrame, threshold: float, scale: float) -> tuple[DataFrame, DataFrame]:
    """Groups of vectors that all lie within half the linking angle of a centre, so that all of them are linked.

    Returns ``(row, ball, spread)`` for the grouped rows, with their angle to the centre,
    and ``(ball, centre)``. The vectors of a lattice cell share their mean direction as
    centre; those too far from it try again with the other vectors left, in the
    next table's cells. Means are combined on every partition first, so a group may
    hold any share of all rows.
    """
    inside, centres = [], []
    left = rows.withColumn("cells", _first_cells(BALL_ROUNDS, scale)("embedding"))
    for number in range(BALL_ROUNDS):
        cell = [F.get("cells", F.lit(number)).alias("cell"), F.size("embedding").alias("size")]
        crowded = left.select(*cell).groupBy("cell", "size").count().where("count > 1").drop("count")
        met = stored(left.select("*", *cell).join(crowded, ["cell", "size"], "left_semi"), "crowded-vectors")
        largest = F.array_max(F.transform("embedding", F.abs)).cast("double")
        squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
        mean = Summarizer.mean(array_to_vector("embedding"), 1 / (largest * F.sqrt(squares)))
        centre = met.groupBy("cell", "size").agg((F.min("row") * (BALL_ROUNDS + 1) + number).alias("ball"), mean.alias("mean"))
        centre = stored(centre.select("cell", "size", "ball", vector_to_array("mean").cast(rows.schema["embedding"].dataType).alias("centre")), "centres")
        tried = met.join(centre, ["cell", "size"]).withColumn("spread", _angle("embedding", "centre"))
        tried = stored(tried.select("row", "embedding", "cells", "ball", "spread"), "cell-members")
        near = F.col("spread") <= math.acos(threshold) / 2 - MARGIN
        inside.append(tried.where(near).select("row", "ball", "spread"))
        centres.append(centre.select("ball", "centre"))
        left = tried.where(~near).select("row", "embedding", "cells")
    return functools.reduce(DataFrame.union, inside), functools.reduce(DataFrame.union, centres)


def _signatures(placed: DataFrame, tables: int, probes: int, scale: float) -> DataFrame:
    """``(key, own, ball, signs)``: each vector's cells and neighbouring cells, with the signs of 64 projections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, (units,) in _matrices(batch["embedding"]):
                keys = cell_keys(units, tables, probes, scale)
                axes = np.random.default_rng(units.shape[1]).normal(size=(units.shape[1], 64))
                signs = np.packbits(units @ axes > 0, axis=1).view(np.int64).ravel()
                own = np.broadcast_to(np.arange(probes + 1) == 0, keys.shape)
                each = keys[0].size if len(keys) else 0
                columns = [keys.ravel(), own.ravel(), np.repeat(batch["ball"].to_numpy()[rows], each), np.repeat(signs, each)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "own", "ball", "signs"])

    return placed.select("embedding", "ball").mapInArrow(run, "key bigint, own boolean, ball bigint, signs bigint")


def candidate_pairs(placed: DataFrame, threshold: float, tables: int, probes: int, scale: float) -> DataFrame:
    """``(a, b)``: balls with vectors in the same cell, or in a cell next to the other's.

    A ball counts once in a cell. Where each has one vector there, the signs of random
    projections first tell nearly all unrelated pairs apart.
    """
    chance = math.acos(threshold) / math.pi
    most = int(64 * chance + 4 * math.sqrt(64 * chance * (1 - chance)))
    cells = _signatures(placed, tables, probes, scale).groupBy("key", "ball")
    cells = stored(cells.agg(F.max("own").alias("own"), F.min("signs").alias("signs"), F.max("signs").alias("other_signs")), "lattice-cells")
    one = F.col("a.signs") == F.col("a.other_signs"), F.col("b.signs") == F.col("b.other_signs")
    unlike = one[0] & one[1] & (F.bit_count(F.col("a.signs").bitwiseXOR(F.col("b.signs"))) > most)
    met = cells.where("own").alias("a").join(cells.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.ball") != F.col("b.ball")) & ~unlike)
    return met.select(F.least("a.ball", "b.ball").alias("a"), F.greatest("a.ball", "b.ball").alias("b")).distinct()


def near_duplicates(
    vectors: DataFrame, threshold: float = THRESHOLD, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding)``.

    Vectors with a cosine of at least ``threshold`` are linked; ``component_id`` is the
    smallest vec_id that links lead to, and the row with that id is ``kept``. Each table
    projects the vectors to eight dimensions and hashes them to the nearest point of the
    E8 lattice; vectors meet in their own cell and the ``probes`` closest neighbouring ones. What
    meets is verified, so no link is wrong; about 94 in 100 links right at the threshold are
    found, and over 99 at a cosine of 0.97. A larger ``scale`` has fewer vectors share a cell and
    finds fewer links.

    Close groups count as one: links within a ball, and between balls that lie near enough
    as a whole, are counted without comparing their vectors, so a very large
    group of copies costs no more than its rows. Vectors that are null, empty or zero, or
    hold a null or a number that isn't finite, link with nothing, nor do vectors of
    different lengths. Repeated rows are linked like any other vectors; a null vec_id is a component's
    id only if it has no other. Other columns are ignored; an empty table gives no rows.
    """
    limit = math.acos(threshold)
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), "embedding"), "vectors")
    usable = rows.where(_usable("embedding"))
    inside, centres = balls(usable.select("row", "embedding"), threshold, scale)
    alone = F.col("row") * (BALL_ROUNDS + 1) + BALL_ROUNDS
    placed = usable.join(inside, "row", "left").withColumn("ball", F.coalesce("ball", alone)).withColumn("spread", F.coalesce("spread", F.lit(0.0)))
    sizes = placed.groupBy("ball").agg(F.count("*").alias("n"), F.max("spread").alias("radius"), F.min("vec_id").alias("first"))
    sizes = stored(sizes, "balls")
    single = usable.join(inside, "row", "left_anti").select(alone.alias("ball"), F.col("embedding").alias("centre"))
    centres = centres.union(single)

    pairs = candidate_pairs(placed, threshold, tables, probes, scale)
    for side in ("a", "b"):
        about = sizes.join(centres, "ball").select(F.col("ball").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("n", "radius", "centre")])
        pairs = pairs.join(about, side)
    pairs = pairs.withColumn("angle", _angle("centre_a", "centre_b")).withColumn("reach", F.col("radius_a") + F.col("radius_b"))
    pairs = stored(pairs.where(F.col("angle") - F.col("reach") <= limit + MARGIN), "near-balls")
    whole = F.col("angle") + F.col("reach") <= limit - MARGIN
    names = ["a", "b", "n_b", "radius_b", "centre_b", "whole"]
    both = pairs.select("a", "b", "n_b", "radius_b", "centre_b", whole).union(pairs.select("b", "a", "n_a", "radius_a", "centre_a", whole)).toDF(*names)

    partly = placed.select("row", "embedding", F.col("ball").alias("a")).join(both.where("not whole"), "a")
    partly = partly.withColumn("angle", _angle("embedding", "centre_b")).where(F.col("angle") - F.col("radius_b") <= limit + MARGIN)
    partly = stored(partly.select("row", "embedding", "a", "b", "n_b", (F.col("angle") + F.col("radius_b") <= limit - MARGIN).alias("whole")), "partly-near")
    others = placed.select(F.col("ball").alias("b"), F.col("embedding").alias("other"))
    single_links = partly.where("not whole").join(others, "b").where(cosine("embedding", "other") >= threshold)
    single_links = stored(single_links.groupBy("row", "a", "b").agg(F.count("*").alias("n_b")).union(partly.where("whole").select("row", "a", "b", "n_b")), "links")

    edges = pairs.where(whole).select("a", "b").union(single_links.select("a", "b"))
    roots = components(edges.toDF("u", "v")).select(F.col("node").alias("ball"), "root")
    sizes = sizes.join(roots, "ball", "left").withColumn("root", F.coalesce("root", "ball"))
    sizes = sizes.join(sizes.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("ball", "n", "component_id")
    of_ball = both.where("whole").groupBy(F.col("a").alias("ball")).agg(F.sum("n_b").alias("near"))
    of_row = single_links.groupBy("row").agg(F.sum("n_b").alias("own"))
    counted = placed.select("row", "ball").join(sizes.join(of_ball, "ball", "left"), "ball").join(of_row, "row", "left")
    counted = counted.select("row", "component_id", (F.col("n") - 1 + F.coalesce("near", F.lit(0)) + F.coalesce("own", F.lit(0))).alias("n_links"))
    found = rows.select("row", "vec_id").join(counted, "row", "left")
    root = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), root.alias("component_id"), F.col("vec_id").eqNullSafe(root).alias("kept"))
