"""Comparing all rows that share a key, without gathering them in one task.

Rows of a key with more than a block's worth of rows are dealt into blocks,
and each pair of blocks becomes a unit of work of its own.  Every pair of rows
of a key meets in exactly one unit; a unit has at most about two blocks of
rows, whatever the size of the key.  Units are packed into groups of similar
size, so many small keys share a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

BLOCK_ROWS = 1_000


def in_units(rows: DataFrame, key: str, item: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``unit``, ``side`` and ``pack``; rows of large keys once for each of their units.

    ``key`` and ``item`` are integer columns.  ``side`` is 0 for units that
    compare a block with itself, else 1 or 2 for the two blocks.
    """
    totals = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = stored(totals.where(F.col("_n") > block_rows).withColumnRenamed(key, "_key"), "large-keys")
    n_rows = rows.count()
    blocks = F.coalesce(F.ceil(F.col("_n") / block_rows), F.lit(1)).cast("int")
    dealt = (
        rows.join(large, F.col(key) == F.col("_key"), "left")
        .withColumn("_blocks", blocks)
        .withColumn("_block", F.pmod(F.xxhash64(item, F.lit(1)), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    low, high = F.least("_block", "_other"), F.greatest("_block", "_other")
    return dealt.withColumns(
        {
            "unit": F.xxhash64(key, low, high),
            "side": F.when(low == high, 0).when(F.col("_block") == low, 1).otherwise(2),
        }
    ).withColumn("pack", F.pmod("unit", F.lit(max(1, n_rows // (2 * block_rows))))).drop(
        "_key", "_n", "_blocks", "_block", "_other"
    )


def units(pack: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the rows to compare: all with all others where both arrays are the same one."""
    unit, side = pack["unit"].to_numpy(), pack["side"].to_numpy()
    order = np.lexsort((side, unit))
    cuts = np.flatnonzero(np.diff(unit[order])) + 1
    for members in np.split(order, cuts):
        if len(members) < 2:
            continue
        if side[members[0]] == 0:
            yield members, members
        else:
            yield members[side[members] == 1], members[side[members] == 2]


class Groups:
    """Groups of positions that grow together as links between them are found."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def link(self, position: int, others: np.ndarray) -> None:
        """Join the groups of ``position`` and ``others``."""
        found = np.unique(self.of[others])
        least = min(found[0], self.of[position]) if len(found) else self.of[position]
        for group in (*found, self.of[position]):
            if group != least:
                self.of[self.of == group] = least
