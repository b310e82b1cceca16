"""Counts over the flows that came just before each flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.ranking import number_rows

#: Flows of the sequence that are counted in one piece.
BLOCK = 100_000


def recent_counts(flows: DataFrame, key: str, time: str, counts: dict[str, list[str]],
                  last: int = 100, block: int = BLOCK) -> DataFrame:
    """For every flow, how many of the ``last`` flows up to and with itself agree
    with it in some columns.

    ``counts`` names each result and the columns it compares, null equal to null.
    All flows form one sequence by ``time``, then ``key``, nulls first; rows that
    repeat a key count once. Returns ``key`` and the counts.

    The sequence is numbered by ranges and cut into blocks, each of which also
    gets the ``last - 1`` flows before it. A block is counted without the others,
    so neither a busy host nor a busy hour ends up in one task.
    """
    if block < last:
        raise ValueError("a block must hold at least as many flows as are counted")
    columns = list(dict.fromkeys([time, *[c for compared in counts.values() for c in compared]]))
    single = flows.groupBy(key).agg(F.min(F.struct(*columns)).alias("_flow")).select(
        F.lit(0).alias("_all"), key, F.col("_flow.*"))
    numbered = number_rows(single, "_all", [F.asc(time), F.asc(key)], "_n")
    home = F.expr(f"_n div {block}")
    pieces = numbered.withColumn("_home", home).withColumn(
        "_block", F.explode(F.array_distinct(F.array(home, F.expr(f"(_n + {last - 1}) div {block}")))))
    # Blocks lie whole in a partition, so that every count below only sorts.
    pieces = pieces.repartition("_block")
    found = [F.expr(f"count(1) over (partition by _block, {', '.join(f'`{c}`' for c in compared)} order by _n "
                    f"range between {last - 1} preceding and current row)").cast("int").alias(name)
             for name, compared in counts.items()]
    return pieces.select(key, "_home", "_block", *found).where("_home = _block").select(key, *counts)
