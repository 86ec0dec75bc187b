"""How items spread from user to user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import work_dir


def share_sources(shares: DataFrame, follows: DataFrame) -> DataFrame:
    """Add ``source_id``: the latest earlier share of the item by someone whom the sharer follows.

    ``shares`` has ``share_id, item, sharer, ts``, ``follows`` has ``sharer, follower``.  A share
    looks at each user it may come from as a row in that user's timeline of the item, and
    takes over the last share before it.  So no two shares of an item are ever paired.
    """
    shares = shares.select("share_id", "item", "sharer", "ts").distinct()
    users = follows.where("follower is not null and follower != sharer").select(F.col("sharer").alias("of"), "follower").distinct()
    asked = shares.join(users, F.col("sharer") == F.col("follower")).select("item", "of", "ts", F.col("share_id").alias("asking"))
    shared = shares.where("sharer is not null").select("item", F.col("sharer").alias("of"), "ts", "share_id")
    asked = asked.join(shared.select("item", "of").distinct(), ["item", "of"], "left_semi")
    timeline = shared.unionByName(asked, allowMissingColumns=True).withColumn("at", F.unix_micros("ts"))
    earlier = Window.partitionBy("item", "of").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("share_id").isNotNull(), F.struct("at", "share_id"))).over(earlier)
    found = timeline.select("asking", last.alias("last")).where("asking is not null and last is not null")
    source = found.groupBy(F.col("asking").alias("share_id")).agg(F.max("last").alias("last"))
    return shares.join(source, "share_id", "left").withColumn("source_id", F.col("last.share_id")).drop("last")


def chain_roots(links: DataFrame) -> DataFrame:
    """``id, root, depth`` of every chain member from links ``id, source``, null for a root.

    Every step doubles the length of the known part of each chain, so chains of thousands of
    links take about a dozen steps.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "chains")
    known = links.select("id", F.coalesce("source", "id").alias("root"), F.col("source").isNotNull().cast("int").alias("depth"))
    step, open_chains = 0, True
    while open_chains:
        known.write.parquet(f"{folder}/{step}")
        known = spark.read.parquet(f"{folder}/{step}")
        above = known.where("depth > 0").select(F.col("id").alias("_id"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        open_chains = not known.join(above, F.col("root") == F.col("_id"), "left_semi").isEmpty()
        known = known.join(above, F.col("root") == F.col("_id"), "left").select(
            "id", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")
        )
        step += 1
    return known
