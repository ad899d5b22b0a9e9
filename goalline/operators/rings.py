"""Groups of accounts that act on the same events: overlapping sets, linked into rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalline.operators.graph import connected_components
from goalline.session import landed

#: Sets that one task compares with others for the same event.
BLOCK = 1000


def overlapping_sets(sets: DataFrame, least: int = 2, block: int = BLOCK) -> DataFrame:
    """Pairs of sets that share at least ``least`` items and half of the items of each.

    ``sets`` has ``id`` and ``items``, an array of distinct strings; ids and sets are
    distinct.  Returns ``a, b`` with a < b.

    Two sets that overlap so far have an item in common among the rarest of each,
    however the others are chosen, so only those are joined; an item that is in very
    many sets is seldom one of them.  Where it is, its sets are compared in blocks by
    separate tasks.
    """
    sized = landed(sets.withColumn("n", F.size("items")).where(F.col("n") >= least), "item-sets")
    each = sized.select("id", "n", F.explode("items").alias("item"))
    counts = each.groupBy("item").agg(F.count("id").alias("uses"))
    rarest = Window.partitionBy("id").orderBy("uses", "item")
    needed = F.greatest(F.lit(least), F.ceil(F.col("n") / 2))
    keys = each.join(counts, "item").withColumn("place", F.row_number().over(rarest)).where(
        F.col("place") <= F.col("n") - needed + 1).select("id", "n", "item")
    blocks = keys.groupBy("item").agg(F.ceil(F.count("id") / block).alias("blocks"))
    keys = keys.join(blocks, "item")
    one = keys.select("item", F.col("id").alias("a"), F.col("n").alias("n_a"), F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    other = keys.select("item", F.col("id").alias("b"), F.col("n").alias("n_b"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    near = F.col("n_a").between(F.ceil(F.col("n_b") / 2), 2 * F.col("n_b"))
    pairs = one.join(other, ["item", "block"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()
    items = lambda side: sized.select(F.col("id").alias(side), F.col("items").alias(f"items_{side}"))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    enough = (shared >= least) & (2 * shared >= F.greatest(F.size("items_a"), F.size("items_b")))
    return pairs.join(items("a"), "a").join(items("b"), "b").where(enough).select("a", "b")


def rings(acts: DataFrame, member: str, event: str, least: int = 2) -> DataFrame:
    """Members linked because they act on the same events, directly or through others.

    Two members are linked when they share ``least`` events and half of the events of
    each.  Returns member, ring (its first member), ring_size and links (members linked
    to this one) for all who have a link.  Members with the same events are merged
    before they are compared.
    """
    sets = acts.select(F.col(member).alias("member"), F.col(event).cast("string").alias("event")).groupBy("member").agg(
        F.array_sort(F.collect_set("event")).alias("items")).where(F.size("items") >= least)
    sets = landed(sets, "member-events")
    alike = landed(sets.groupBy("items").agg(F.min("member").alias("id"), F.count("member").alias("members")), "equal-sets")
    links = landed(overlapping_sets(alike.select("id", "items"), least), "set-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    beyond = both.join(alike.select(F.col("id").alias("b"), "members"), "b").groupBy(F.col("a").alias("id")).agg(
        F.sum("members").alias("beyond"))
    groups = alike.select("id", "items", "members").join(beyond, "id", "left").join(
        connected_components(links).withColumnRenamed("node", "id"), "id", "left").select(
        "items", "members", F.coalesce("component", "id").alias("ring"),
        (F.col("members") - 1 + F.coalesce("beyond", F.lit(0))).alias("links")).where("links > 0")
    sizes = groups.groupBy("ring").agg(F.sum("members").alias("ring_size"))
    return sets.join(groups, "items").join(sizes, "ring").select(F.col("member").alias(member), "ring", "ring_size", "links")
