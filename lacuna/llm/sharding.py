"""Puts documents into shards of equal row counts and keeps equal texts together.

Balanced label propagation: documents with equal texts are neighbours, and each starts in a
shard of its own choice. In every round, joins and counts find the shard in which a group
has most members among the shards with room, and members elsewhere move there as far as the
shard's quota admits them. Rounds go on until nobody moves. Documents without neighbours
then fill the shards up, and those beyond a quota go to shards that still lack rows, ones
without neighbours first. Row counts differ by one at most.

A group is handled as at most ``BUNDLES`` bundles of members, so a text that a third of all
rows share is neither one task nor one move; it fills as few shards as the quotas allow.
A null text counts as empty, with size 8. Every input row gives one output row.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.functions.values import DRAW_BITS
from lacuna.llm.corpus import read_table
from lacuna.operators.ranking import bucket_bits, rank_by_draw
from lacuna.session import materialize

SHARDS, BUNDLES = 24, 256
#: Movers to a shard are admitted by the bucket, while the buckets' total fits its quota.
BUCKETS = 1024


def pick(position: Column, values: list[int]) -> Column:
    """``values[position]`` for a short list, one value for each shard."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), position.cast("int") + 1)


def propagate(bundles: DataFrame, quotas: list[int]) -> DataFrame:
    """Move ``bundles`` (``group, bundle, n, shard``) towards their groups' largest shards."""
    full: set[int] = set()
    while True:
        load = {r["shard"]: r["n"] for r in bundles.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        here = F.struct(F.sum("n").over(Window.partitionBy("group", "shard")).alias("members"),
                        (-F.col("shard")).alias("shard"))
        ranked = bundles.repartition("group").withColumn("here", here).withColumn(
            "best", F.max(F.when(~F.col("shard").isin(full), F.col("here"))).over(Window.partitionBy("group")))
        wishes = ranked.withColumn("goal", F.when(F.col("best") > F.col("here"), -F.col("best.shard"))).withColumn(
            "bucket", F.pmod(F.xxhash64("group", "bundle"), F.lit(BUCKETS)))
        wishes = materialize(wishes.drop("here", "best"), "wishes")
        wanted = wishes.where("goal is not null").groupBy("goal").agg(F.sum("n").alias("n")).collect()
        if not wanted:
            return bundles
        leaving = {r["shard"]: r["n"] for r in wishes.where("goal is not null").groupBy("shard").agg(
            F.sum("n").alias("n")).collect()}
        room = [max(0, q - load.get(k, 0) + leaving.get(k, 0)) for k, q in enumerate(quotas)]
        # A shard that cannot take all who wish to join is full once it has taken what fits.
        full |= {r["goal"] for r in wanted if r["n"] > room[r["goal"]]}
        queue = Window.partitionBy("goal").orderBy("bucket")
        # One row for each shard and bucket, so at most SHARDS * BUCKETS rows.
        admitted = wishes.where("goal is not null").groupBy("goal", "bucket").agg(F.sum("n").alias("n")).withColumn(
            "total", F.sum("n").over(queue)).where(F.col("total") <= pick(F.col("goal"), room)).select(
            "goal", "bucket", F.lit(True).alias("moves"))
        bundles = materialize(wishes.join(F.broadcast(admitted), ["goal", "bucket"], "left").select(
            "group", "bundle", "n", F.when(F.col("moves"), F.col("goal")).otherwise(F.col("shard")).cast("int").alias("shard")), "bundles")


def level(docs: DataFrame, quotas: list[int], key: str) -> DataFrame:
    """Give each row its place, ``slot``, and move those beyond a shard's quota to free places.

    ``docs`` has ``shard``, ``linked`` and the 52-bit number ``draw``.
    """
    order = F.shiftright("draw", 1) + F.when(F.col("linked"), 0).otherwise(1 << (DRAW_BITS - 1))
    ranked = rank_by_draw(docs.withColumn("draw", order.cast("long")), "draw", [key], ["shard"], "slot",
                          bits=1 + bucket_bits(max(quotas)))
    load = {r["shard"]: r["count"] for r in docs.groupBy("shard").count().collect()}
    excess = [max(0, load.get(k, 0) - q) for k, q in enumerate(quotas)]
    free = [max(0, q - load.get(k, 0)) for k, q in enumerate(quotas)]
    excess_before, free_before = ([0, *accumulate(x)][:-1] for x in (excess, free))
    # Rows beyond their quota are numbered across shards; free places are numbered alike.
    number = pick(F.col("shard"), excess_before) + F.col("slot") - pick(F.col("shard"), quotas)
    target = F.lit(0)
    for k in range(len(quotas)):
        if free[k]:
            target = F.when(F.col("number") >= free_before[k], k).otherwise(target)
    ranked = ranked.withColumn("number", F.when(F.col("slot") >= pick(F.col("shard"), quotas), number)).withColumn(
        "target", F.when(F.col("number").isNotNull(), target))
    moved = F.col("number") - pick(F.col("target"), free_before) + pick(F.col("target"), [load.get(k, 0) for k in range(len(quotas))])
    return ranked.withColumn("slot", F.coalesce(moved, "slot")).withColumn(
        "shard", F.coalesce("target", "shard").cast("int")).drop("number", "target", "draw", "linked")


def shard_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """``key, size, text_crc32, shard, slot`` for every row: bytes and checksum of its text, and its place."""
    content = F.coalesce(F.col(text), F.lit(""))
    draw = F.xxhash64(key, F.lit("shard"))
    nodes = materialize(docs.select(
        key, (F.octet_length(content) + 8).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        F.unhex(F.md5(content)).alias("group"), F.pmod(draw, F.lit(BUNDLES)).alias("bundle"),
        F.shiftrightunsigned(draw, 64 - DRAW_BITS).alias("draw")), "documents")
    rows = nodes.count()
    quotas = [rows // shards + (k < rows % shards) for k in range(shards)]
    bundles = nodes.groupBy("group", "bundle").agg(F.count(F.lit(1)).alias("n"))
    several = bundles.groupBy("group").agg(F.sum("n").alias("members")).where("members > 1").select("group")
    start = F.pmod(F.xxhash64("bundle", "group"), F.lit(shards)).cast("int")
    linked = propagate(materialize(bundles.join(several, "group").withColumn("shard", start), "bundles"), quotas)
    placed = nodes.join(linked.drop("n"), ["group", "bundle"], "left").select(
        key, "size", "text_crc32", "draw", F.col("shard").isNotNull().alias("linked"),
        F.coalesce("shard", F.pmod("draw", F.lit(shards)).cast("int")).alias("shard"))
    return level(materialize(placed, "placed"), quotas, key)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, with equal row counts and equal texts together."""
    placed = shard_rows(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
