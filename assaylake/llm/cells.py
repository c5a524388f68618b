"""Links among rows that share a cell (a grid cell, a band or any other bucket).

Full cells are dealt into blocks, and every pair of blocks is compared on its
own, so that no task holds a whole cell however common it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.tables import materialise

#: Tells for two arrays of row numbers which pairs are linked.
Near = Callable[[np.ndarray, np.ndarray], np.ndarray]


def split_full_cells(cells: DataFrame, key: str, block: int) -> DataFrame:
    """Deal cells of more than ``block`` rows into blocks; each pair of blocks becomes a cell of its own.

    Adds ``side``: 2 in the cells of a single block, where all rows are
    compared, otherwise 0 or 1 for the two blocks to be compared.
    """
    full = materialise(cells.groupBy("cell").agg(F.count("*").alias("rows")).where(F.col("rows") > block), "full-cells")
    blocks = F.ceil(F.coalesce(F.col("rows"), F.lit(1)) / block).cast("int")
    own = F.pmod(F.xxhash64(F.lit(7), key), F.col("_blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.when(F.col("_blocks") == 1, F.col("cell"))
        .otherwise(F.xxhash64("cell", F.least(other, "_own"), F.greatest(other, "_own"))).alias("cell"),
        F.when(other == F.col("_own"), 2).when(F.col("_own") < other, 0).otherwise(1).cast("byte").alias("side")))
    rest = [c for c in cells.columns if c != "cell"]
    return (cells.join(full, "cell", "left").withColumn("_blocks", blocks).withColumn("_own", own)
            .select(*rest, F.explode(tiles).alias("t")).select("t.cell", "t.side", *rest))


def _forest(cell: np.ndarray, side: np.ndarray, near: Near) -> np.ndarray:
    """Root of every row, for rows sorted by cell: linked rows share it.

    Row i is compared with row i + step of the same cell, for all rows at
    once and every step that some cell is long enough for.
    """
    n = len(cell)
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    end = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    root = np.arange(n)
    rows = np.arange(n)
    step = 0
    while True:
        step += 1
        rows = rows[rows + step < end[rows]]
        if not len(rows):
            return root
        left = rows[(side[rows] == 2) | (side[rows] != side[rows + step])]
        left = left[near(left, left + step)]
        right = left + step
        while len(left):
            a, b = root[left], root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            if not len(left):
                break
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(jump := root[root], root):
                root = jump


def links_in_cells(cells: DataFrame, key: str, near: Callable[[pa.Table], Near], block: int) -> DataFrame:
    """Links (``a`` > ``b``, values of ``key``) that connect rows just as all linked pairs of shared cells do.

    ``cells`` has a ``cell``, the long ``key`` and what ``near`` needs to
    compare rows; it is read twice.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def linked(table: pa.Table) -> pa.RecordBatch:
            root = _forest(table["cell"].to_numpy(), table["side"].to_numpy(), near(table))
            found = np.flatnonzero(root != np.arange(len(root)))
            keys = table[key].to_numpy()
            ends = keys[found], keys[root[found]]
            return pa.RecordBatch.from_arrays([pa.array(np.maximum(*ends)), pa.array(np.minimum(*ends))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch["cell"][-1]
            first_of_last = int(np.searchsorted(batch["cell"].to_numpy(), last.as_py()))
            if first_of_last:
                yield linked(pa.Table.from_batches([*held, batch.slice(0, first_of_last)]))
                held = []
            elif held and held[-1]["cell"][-1] != last:
                yield linked(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(first_of_last))
        if held:
            yield linked(pa.Table.from_batches(held))

    found = (split_full_cells(cells, key, block).repartition("cell").sortWithinPartitions("cell", key)
             .mapInArrow(compare, "a long, b long").distinct())
    # A row has a link for each cell it shares, to the first row there. Link it to the
    # smallest of those only, and the others, which are few, to that one.
    smallest = F.min("b").over(Window.partitionBy("a"))
    return (found.withColumn("m", smallest)
            .select("m", F.explode(F.array("a", "b")).alias("a")).where("a != m")
            .select("a", F.col("m").alias("b")).distinct())
