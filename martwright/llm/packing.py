"""Packing of pieces of text into fixed-length sequences by a grouping genetic algorithm.

Pieces are dealt into parts of some thousand, and each part is packed by
several islands, which hold a small population of packings each. A crossover
takes the well-filled sequences of one packing into another, removes those that
held the same pieces, and puts the pieces that lost their place where they fit
best. After each era an island's best packing also goes to the next island. The
best packing of a part wins. Sequences that stay too empty are then taken apart
over all parts and packed once more, so that parts share their leftovers.

A task holds one part only, whatever the number of pieces.

Odd rows: pieces of full length fill a sequence alone. Rows without a length, or
with one outside 1 to the capacity, are refused with an error. Equal pieces are
packed as often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PackingParams:
    """Sizes of the search; ``well_filled`` is the share from which a sequence is kept after the first round."""

    capacity: int = 4096
    part_rows: int = 8_192
    islands: int = 2
    eras: int = 2
    population: int = 4
    crossovers: int = 8
    injected: float = 0.3
    well_filled: float = 0.999


def best_fit(sizes: np.ndarray, items: np.ndarray, bins: np.ndarray, free: list[int], capacity: int) -> None:
    """Put ``items``, in the given order, each into the bin that it leaves least room in, or into a new one.

    ``bins`` (by item) and ``free`` (by bin) are changed in place.
    """
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin with room r is listed
    for own, room in enumerate(free):
        if room:
            by_room.setdefault(room, []).append(own)
            rooms |= 1 << room
    for item, size in zip(items.tolist(), sizes[items].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            listed = by_room[room]
            own = listed.pop()
            if not listed:
                rooms ^= 1 << room
        else:
            own, room = len(free), capacity
            free.append(capacity)
        bins[item] = own
        free[own] = room = room - size
        if room:
            by_room.setdefault(room, []).append(own)
            rooms |= 1 << room


def crossover(
    sizes: np.ndarray, into: np.ndarray, giver: np.ndarray, share: float, capacity: int, chance: np.random.Generator
) -> np.ndarray:
    """``into`` with a share of the best-filled bins of ``giver`` and without the bins that they clash with."""
    filled = np.bincount(giver, sizes)
    ranked = np.argsort(-(filled + chance.random(len(filled)) * capacity / 50))
    chosen = np.full(len(filled), -1)
    chosen[ranked[: max(1, int(share * len(filled)))]] = 1
    injected = chosen[giver] > 0
    broken = np.zeros(into.max() + 1, bool)
    broken[into[injected]] = True
    displaced = broken[into] & ~injected
    own = np.where(injected, giver + len(broken), into)
    own[displaced] = -1
    numbers, own[~displaced] = np.unique(own[~displaced], return_inverse=True)
    free = (capacity - np.bincount(own[~displaced], sizes[~displaced], len(numbers))).astype(int).tolist()
    homeless = np.flatnonzero(displaced)
    best_fit(sizes, homeless[np.argsort(-sizes[homeless], kind="stable")], own, free, capacity)
    return own


def fitness(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Better packings are greater: fewer bins first, then more unequal ones, whose room is easier to use."""
    filled = np.bincount(bins, sizes) / capacity
    return -len(filled), float((filled**2).sum())


def evolve(sizes: np.ndarray, elites: list[np.ndarray], params: PackingParams, seed: int) -> np.ndarray:
    """The best packing of one island after an era that began with ``elites``."""
    chance = np.random.default_rng(seed)
    population = list(elites)
    while len(population) < params.population:
        noise = chance.random(len(sizes)) * (params.capacity / 16 if population else 0)
        bins = np.full(len(sizes), -1)
        best_fit(sizes, np.argsort(-(sizes + noise), kind="stable"), bins, [], params.capacity)
        population.append(bins)
    scores = [fitness(sizes, bins, params.capacity) for bins in population]
    least = -(-int(sizes.sum()) // params.capacity)
    for _ in range(params.crossovers):
        if -max(scores)[0] == least:
            break  # no packing has fewer sequences
        into, giver = chance.choice(len(population), 2, replace=False)
        child = crossover(sizes, population[into], population[giver], params.injected, params.capacity, chance)
        worst, score = min(range(len(scores)), key=scores.__getitem__), fitness(sizes, child, params.capacity)
        if score > scores[worst]:
            population[worst], scores[worst] = child, score
    return population[max(range(len(scores)), key=scores.__getitem__)]


_ROWS = "part long, island int, origin int, item long, length long, bin long"


def _by_origin(table: pa.Table) -> tuple[pa.Table, np.ndarray, list[np.ndarray]]:
    """Items once each and in order, their sizes, and the packings that the rows carry."""
    table = table.sort_by([("origin", "ascending"), ("item", "ascending")])
    origins = table["origin"].to_numpy()
    count = int((origins == origins[0]).sum())
    items = table.slice(0, count)
    bins = table["bin"].to_numpy().reshape(-1, count)
    return items, items["length"].to_numpy(), [] if origins[0] < 0 else list(bins)


def _pack_once(pieces: DataFrame, parts: Column, params: PackingParams) -> DataFrame:
    """Pack (item, length) rows part by part: item, length, part, bin, offset and the bin's filled length."""

    def era(number: int):
        def run(table: pa.Table) -> pa.Table:
            items, sizes, elites = _by_origin(table)
            part, island = items["part"][0].as_py(), items["island"][0].as_py()
            best = evolve(sizes, elites, params, seed=(part * params.islands + island) * params.eras + number)
            origin = np.full(len(best), island, np.int32)
            items = items.set_column(2, "origin", pa.array(origin)).set_column(5, "bin", pa.array(best, pa.int64()))
            neighbour = pa.array(np.full(len(best), (island + 1) % params.islands, np.int32))
            last = number == params.eras - 1 or params.islands == 1
            return items if last else pa.concat_tables([items, items.set_column(1, "island", neighbour)])

        return run

    def choose(table: pa.Table) -> pa.Table:
        items, sizes, packings = _by_origin(table)
        bins = max(packings, key=lambda bins: fitness(sizes, bins, params.capacity))
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - before[np.searchsorted(bins[order], bins[order])]
        placed = items.select(["item", "length", "part"])
        filled = np.bincount(bins, sizes).astype(np.int64)[bins]
        for name, column in (("bin", bins.astype(np.int64)), ("offset", offsets), ("filled", filled)):
            placed = placed.append_column(name, pa.array(column))
        return placed

    rows = pieces.select(
        parts.cast("long").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(params.islands - 1))).alias("island"),
        F.lit(-1).alias("origin"), "item", "length", F.lit(-1).cast("long").alias("bin"),
    )
    for number in range(params.eras):
        rows = rows.groupBy("part", "island").applyInArrow(era(number), _ROWS)
    return rows.groupBy("part").applyInArrow(
        choose, "item long, length long, part long, bin long, offset long, filled long"
    )


def pack_pieces(pieces: DataFrame, folder: str, params: PackingParams = PackingParams()) -> DataFrame:
    """Sequence and offset of each piece of ``pieces`` (item, a number of its own, and length).

    Returns item, sequence_id and offset. The first round is stored under ``folder``.
    """
    spark = pieces.sparkSession
    checked = pieces.select(
        "item",
        F.when(F.col("length").between(1, params.capacity), F.col("length").cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("piece of no usable length: "), F.col("item"))))
        .alias("length"),
    )
    full = checked.where(F.col("length") == params.capacity)
    short = checked.where(F.col("length") < params.capacity)

    def parts(rows: DataFrame) -> Column:
        return F.pmod(F.xxhash64("item"), F.lit(max(1, -(-rows.count() // params.part_rows))))

    _pack_once(short, parts(short), params).write.parquet(f"{folder}/packed")
    packed = spark.read.schema("item long, length long, part long, bin long, offset long, filled long").parquet(
        f"{folder}/packed"
    )
    kept = F.col("filled") >= params.well_filled * params.capacity
    left = packed.where(~kept).select("item", "length")
    again = _pack_once(left, parts(left), params)

    def numbered(rows: DataFrame, kind: int) -> DataFrame:
        number = 3 * (F.col("part") * (1 << 24) + F.col("bin")) + kind
        return rows.select("item", number.alias("sequence_id"), "offset")

    alone = full.select("item", (3 * F.col("item") + 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return alone.union(numbered(packed.where(kept), 0)).union(numbered(again, 1))
