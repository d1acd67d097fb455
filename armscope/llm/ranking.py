"""A consecutive number for every row of a sorted table, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armscope.llm.components import stored


def numbered(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``rows`` with a column ``name``: 0 for the first row in ``order``, 1 for the next...

    Rows are dealt by ranges of ``order`` and counted within each part; a part's first number
    is the size of the parts before it. ``order`` should tell all rows apart, so that ranges
    can be even and numbers repeat from run to run. An empty table stays empty.
    """
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The identifier holds the part in its upper bits and the row's place in the lower 33.
    marked = stored(parts.withColumn("_mark", F.monotonically_increasing_id()), "numbered")
    marked = marked.withColumn("_part", F.shiftright("_mark", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part of the table.
    before = marked.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_mark").bitwiseAND(F.lit((1 << 33) - 1))
    return marked.join(F.broadcast(before), "_part").withColumn(name, place).drop("_mark", "_part", "_before")
