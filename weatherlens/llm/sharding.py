"""Shards of nearly equal bytes by histogram sort.

Every document gets a 62-bit sort key: 31 bits of its text's hash, so that
equal texts lie together, then 31 bits of a hash of its other columns, so that
a text with very many copies can still be cut.  The key space is divided into
cells.  Each pass counts exact bytes and rows below the cell boundaries across
all partitions, and the next pass probes only inside the cells that hold a
shard boundary or too many bytes.  When every boundary meets the tolerance, one
exchange deals the documents to their cells.  Equal texts go to one shard, unless
they are so many that the shards would become uneven.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, functions as F

from weatherlens.llm.storage import checkpointed

KEY_BITS = 62
TEXT_BITS = 31


def _sort_key(docs: DataFrame) -> Column:
    half = 2**TEXT_BITS - 1
    others = [F.col(c) for c in docs.columns if c != "text"]
    low = F.xxhash64(*others).bitwiseAND(F.lit(half)) if others else F.lit(0).cast("bigint")
    return F.shiftleft(F.xxhash64("text").bitwiseAND(F.lit(half)), TEXT_BITS) + low


def _cell(key: Column, split: list[set[int]], bits: int) -> Column:
    """The finest cell holding ``key``: a leading 1, then the key's leading bits.

    ``split[i]`` has the cells of level i that are divided further.
    """
    prefix = lambda level: F.shiftright(key, KEY_BITS - bits * level) + F.lit(1 << bits * level)
    cell = prefix(len(split) + 1)
    for level in range(len(split), 0, -1):
        cell = F.when(prefix(level).isin(sorted(split[level - 1])), cell).otherwise(prefix(level))
    return cell


def _histogram(keyed: DataFrame, bits: int, shards: int, tolerance: float) -> tuple[list[set[int]], list[tuple]]:
    """Divide cells until shard boundaries are close enough; the divided cells and the final (cell, bytes, rows) in key order."""
    split: list[set[int]] = []
    cells: dict[int, tuple[int, int]] = {}
    probed = keyed
    while True:
        level = len(split) + 1
        counted = probed.groupBy(_cell(F.col("key"), split, bits).alias("cell")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        cells |= {r["cell"]: (r["bytes"], r["rows"]) for r in counted.collect()}
        ordered = sorted(cells, key=_start)
        total = sum(b for b, _ in cells.values())
        coarse, below = set(), 0
        for cell in ordered:
            size, rows = cells[cell]
            cut = (below * shards) // max(total, 1) != ((below + size) * shards) // max(total, 1)
            if rows > 1 and (cut and size > tolerance * total / shards or size > total / 2 ** (bits - 2)):
                if cell.bit_length() - 1 == bits * level:
                    coarse.add(cell)
            below += size
        if not coarse or bits * (level + 1) > KEY_BITS:
            return split, [(c, *cells[c]) for c in ordered]
        for cell in coarse:
            del cells[cell]
        split.append(coarse)
        parent = F.shiftright("key", KEY_BITS - bits * level) + F.lit(1 << bits * level)
        probed = probed.where(parent.isin(sorted(coarse)))


def _start(cell: int) -> int:
    """The smallest key in a cell."""
    level_bits = cell.bit_length() - 1
    return (cell - (1 << level_bits)) << (KEY_BITS - level_bits)


def _text(cell: int) -> int:
    """One number for all cells that hold parts of one text, and one for each cell of whole texts."""
    return _start(cell) >> KEY_BITS - TEXT_BITS if cell.bit_length() - 1 > TEXT_BITS else -cell


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.002, bits: int = 14, largest_group: float = 0.05) -> DataFrame:
    """``docs`` plus ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one (one for a null text), and the
    shards' sums of it differ from an equal share by about ``tolerance`` of a
    share, or by half of the document or group of equal texts that lies on a
    boundary.  Equal texts share a shard if they fill at most ``largest_group``
    of one; larger groups are cut like other rows.  ``slot``
    numbers a shard's documents from 0 without gaps, in key order.  An empty
    table gives an empty result.  Rows equal in all columns count as separate
    documents; their order among each other is arbitrary.  Columns of ``docs``
    named like the added ones are replaced.

    The driver holds a few times 2**``bits`` cells at most, however many documents there are.
    """
    docs = docs.drop("size", "shard", "slot")
    sized = docs.select("*", _sort_key(docs).alias("_key"),
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"))
    keyed = checkpointed(sized.select(F.col("_key").alias("key"), "size"))
    split, cells = _histogram(keyed, bits, shards, tolerance)
    total = sum(size for _, size, _ in cells)
    places, below, first = [], 0, [0] * shards
    for _, parts in groupby(cells, lambda c: _text(c[0])):
        parts = list(parts)
        start, group = below, sum(size for _, size, _ in parts)
        for cell, size, rows in parts:
            twice_middle = 2 * start + group if group * shards <= largest_group * total else 2 * below + size
            shard = min(shards - 1, twice_middle * shards // (2 * total))
            places.append((cell, shard, first[shard]))
            first[shard] += rows
            below += size
    placed = docs.sparkSession.createDataFrame(places, "_cell bigint, shard int, _first bigint")
    in_cell = F.row_number().over(Window.partitionBy("_cell").orderBy("_key"))
    return (sized.withColumn("_cell", _cell(F.col("_key"), split, bits))
            .join(F.broadcast(placed), "_cell")
            .withColumn("slot", F.col("_first") + in_cell - 1)
            .drop("_cell", "_first", "_key"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard."""
    sharded.write.partitionBy("shard").parquet(path)
