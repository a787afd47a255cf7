"""Sharding by a consistent-hash ring with bounded loads.

Each shard owns several points of a ring, each row hashes to a place on it and
belongs to the next point's shard.  A shard takes no more than its load; rows
that find it full continue clockwise to the next shard with room.  Rows are
counted per stretch between two points, the overflow is settled on that small
table, and every row then finds its shard and slot from its rank in its stretch.
"""

from __future__ import annotations

import zlib

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POINTS = 64  # of each shard on the ring
_RING = 1 << 32


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(place, shard) in ring order; two shards never share a place."""
    places: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            places.setdefault(zlib.crc32(f"shard {shard} point {point}".encode()), shard)
    return sorted(places.items())


def settle(counts: list[int], owners: list[int], loads: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(stretch, first rank, end rank, shard, first slot) for every run of rows that stays together.

    Each stretch offers its rows to its own point first, then what is left to
    the next point clockwise, all stretches in step.
    """
    placed, left, room, runs = [0] * len(counts), list(counts), list(loads), []
    waiting = [i for i, n in enumerate(counts) if n]
    hop = 0
    while waiting:
        for i in waiting:
            shard = owners[(i + hop) % len(owners)]
            if n := min(left[i], room[shard]):
                runs.append((i, placed[i], placed[i] + n, shard, loads[shard] - room[shard]))
                placed[i] += n
                left[i] -= n
                room[shard] -= n
        waiting = [i for i in waiting if left[i]]
        hop += 1
    return runs


def ring_shards(rows: DataFrame, key: Column, ties: list[Column], shards: int = 16, slack: float = 0.0,
                points: int = POINTS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    A shard's load is its equal part of all rows, times 1 + ``slack``.  Without
    slack, shards differ by one row at most; with some, fewer rows move when a
    shard is added.  ``key`` places a row on the ring; ``ties`` order rows of
    equal keys.  Rows equal in all of these are interchangeable.  Existing
    columns of the two names are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    ring = ring_points(shards, points)
    place = F.shiftrightunsigned(F.xxhash64(key), 32).cast("double")
    cut = Bucketizer(splits=[float("-inf"), *[p + 0.5 for p, _ in ring[:-1]], float("inf")],
                     inputCol="_place", outputCol="_stretch")
    last = ring[-1][0]
    # Places after the last point belong to the first one.
    around = lambda df: (cut.transform(df.withColumn("_place", place))
                         .withColumn("_stretch", F.when(F.col("_place") > last, 0).otherwise(F.col("_stretch").cast("int"))))
    counts = [0] * len(ring)
    for stretch, n in around(rows).groupBy("_stretch").count().collect():
        counts[stretch] = n
    total = sum(counts)
    if slack:
        loads = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        loads = [total // shards + (s < total % shards) for s in range(shards)]
    runs = rows.sparkSession.createDataFrame(
        settle(counts, [s for _, s in ring], loads),
        "_run int, _from long, _until long, shard int, _slot long")
    order = Window.partitionBy("_stretch").orderBy("_place", *ties)
    ranked = around(rows.select(*[f"`{c}`" for c in names])).withColumn("_rank", F.row_number().over(order) - 1)
    held = (F.col("_stretch") == F.col("_run")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_until"))
    return ranked.join(F.broadcast(runs), held).select(
        *[f"`{c}`" for c in names], "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))
