"""Packing pieces of known length into as few fixed-size sequences as possible.

Each partition packs its own pieces best-fit. Sequences that are nearly full
are done; the others become items themselves and meet those of neighbouring
partitions in a tree of further best-fit rounds. What counts as nearly full
loosens from round to round until half full will do. Groups meet only while they
stay small together, and the rounds end when they hardly save a sequence more,
so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import ensure_checkpoint_dir

#: Groups that meet in one group of the next round.
FAN_IN = 8
#: Pieces in one merge group at most, and the share of sequences that a further round must save.
MOST_PIECES, LEAST_SAVED = 200_000, 0.005
#: In round r, a sequence is done when at most capacity / 2**(TIGHTEST - r) of it is free.
TIGHTEST = 7


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places items, largest first, where the least room is left over.

    Returns each item's bin, its offset there, and the free room of each bin.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        free[b] = left = room - size
        if not with_room[left]:
            rooms |= 1 << left
        with_room[left].append(b)
    return bins, offsets, np.array(free, np.int64)


def _merge(rows: pa.Table, capacity: int, slack: int) -> pa.Table:
    """One best-fit round over sequences begun earlier; ``open`` marks those that still have room."""
    ids, lengths = rows["sequence_id"].to_numpy(), rows["length"].to_numpy()
    begun, at = np.unique(ids, return_inverse=True)
    fill = np.bincount(at, lengths, len(begun)).astype(np.int64)
    bins, base, free = best_fit(fill, capacity)
    first = np.zeros(len(free), np.int64)
    first[bins[base == 0]] = begun[base == 0]  # a sequence is named after the item it began with
    names = rows.column_names
    for name, values in (("sequence_id", first[bins[at]]), ("offset", rows["offset"].to_numpy() + base[at]), ("open", free[bins[at]] > slack)):
        rows = rows.set_column(names.index(name), name, pa.array(values))
    return rows


def next_groups(sizes: dict[int, int], most: int) -> dict[int, int]:
    """Where each group goes in the next round: up to ``FAN_IN`` neighbours together, with ``most`` pieces between them."""
    found, new, members, held = {}, -1, 0, 0
    for group, n in sorted(sizes.items()):
        if new < 0 or members == FAN_IN or held + n > most:
            new, members, held = new + 1, 0, 0
        found[group], members, held = new, members + 1, held + n
    return found


def _merger(capacity: int, slack: int):
    return lambda rows: _merge(rows, capacity, slack)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` of each piece in its sequence.

    ``length`` (1 to ``capacity``) is a piece's size; sequences have no gaps.
    Columns named sequence_id or offset are replaced. Equal rows are packed as
    separate pieces, and rows stay whole. An empty table gives an empty table. Other columns pass
    through, so keep wide ones out and join them back.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    spark, own = pieces.sparkSession, ["sequence_id", "offset"]
    rows = pieces.select(F.col("length").cast("long").alias("length"), F.struct(*[c for c in pieces.columns if c not in own]).alias("row"))
    packed = rows.withColumns({
        "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "open": F.lit(True), "pack_group": F.spark_partition_id(),
    }).checkpoint()  # the groups of every later round rest on these rows staying where they are

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield from _merge(pa.Table.from_batches(held), capacity, capacity >> TIGHTEST).to_batches(max_chunksize=100_000)

    packed, done, r, before = packed.mapInArrow(first_round, packed.schema).checkpoint(), [], 0, None
    while True:
        groups = packed.where("open").groupBy("pack_group").agg(F.count("*").alias("n"), F.count_if(F.col("offset") == 0).alias("sequences")).collect()
        following, sequences = next_groups({g.pack_group: g.n for g in groups}, MOST_PIECES), sum(g.sequences for g in groups)
        saved = before is None or before - sequences > LEAST_SAVED * before
        if len(set(following.values())) == len(following) or not saved:
            break
        r, before = r + 1, sequences
        done.append(packed.where(~F.col("open")))
        to = F.broadcast(spark.createDataFrame(list(following.items()), "pack_group int, following int"))  # a row per partition
        packed = (
            packed.where("open").join(to, "pack_group").withColumn("pack_group", F.col("following")).select(packed.columns)
            .groupBy("pack_group").applyInArrow(_merger(capacity, capacity >> max(1, TIGHTEST - r)), packed.schema).checkpoint()
        )
    for part in done:
        packed = packed.unionByName(part)
    return packed.select(*[F.col("length") if c == "length" else F.col("row")[c].alias(c) for c in pieces.columns if c not in own], *own)
