"""Connected components of a link table, and other steps that operators on pairs share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.session import work_dir

# Bits in one of Spark's bitmaps, and how many bitmaps tell the keys of a table apart at most.
BITMAP_BITS = 1 << 15
MAX_BITMAPS = 1 << 12
BITS_PER_KEY = 16


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read again: later
    steps don't repeat its work, and a lost executor costs only its own tasks."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_spread(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins on ``key`` so that a key with a large share of ``left`` doesn't stay in one task.

    A second key derived from the first gives both sides their own exchange even where one
    is already grouped by the key, and Spark splits the partitions of such a join by size. It is
    one bit, which hardly adds to what is shuffled.
    """
    spread = lambda df: df.withColumn("_spread", F.xxhash64(key).bitwiseAND(F.lit(1)))
    return spread(left).join(spread(right), [key, "_spread"], how).drop("_spread")


def may_match(df: DataFrame, listed: DataFrame, *keys: str) -> DataFrame:
    """``df`` without most rows whose ``keys``, all integers, aren't in ``listed``; all others stay.

    To be used before a join that keeps a small part of ``df``: the rest isn't shuffled only
    to be dropped, which counts where rows hold whole texts. Hashed keys are looked up in a
    broadcast bitmap of 16 bits a row of ``listed``. Beyond 8 million rows it stays at 16 MB and
    lets more pass. ``listed`` is read twice.
    """
    bitmaps = min(MAX_BITMAPS, listed.count() * BITS_PER_KEY // BITMAP_BITS + 1)
    place = F.pmod(F.xxhash64(*(F.col(k).cast("long") for k in keys)), F.lit(bitmaps * BITMAP_BITS)) + 1
    number, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place).cast("int")
    marks = listed.groupBy(number.alias("_number")).agg(F.bitmap_construct_agg(bit.cast("long")).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(bit, 3) + 1, 1)), 16, 10).cast("int")
    return df.join(F.broadcast(marks), (number == F.col("_number")) & (F.getbit(byte, bit % 8) == 1), "left_semi")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by one of
    its nodes.

    Every round points each node to its smallest neighbour and contracts the links
    accordingly, until none is left; groups of any size take a few rounds. Counts and minima
    are combined before the shuffle, so a node with very many links is no hot spot.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "parents")
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), F.col("parent").alias("component"))
        else:
            step = parents.withColumnRenamed("a", "component")
            labels = join_spread(labels, step, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
            labels = stored(labels, "labels")
        for _ in range(2):  # replaces one end and turns the link round
            step = parents.withColumnRenamed("a", "b")
            links = join_spread(links, step, "b").select(F.col("parent").alias("a"), F.col("a").alias("b"))
        links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if labels is None:
        kind = links.schema["a"].dataType.simpleString()
        return links.sparkSession.createDataFrame([], f"node {kind}, component {kind}")
    return labels
