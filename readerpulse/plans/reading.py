"""What readers read together and in which order: related articles and frequent reading paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.operators.joins import broadcast_if_small
from readerpulse.operators.places import in_order

# How many pairs of articles, one for each device that read both, a task counts on average.
PAIRS_A_TASK = 4_000_000


def related_articles(events: DataFrame, k: int = 10, least: int = 3) -> DataFrame:
    """The ``k`` articles that most share each article's readers, if at least ``least`` devices opened both.

    ``similarity`` is the share of the devices that opened either article which opened both; ties go to the
    smaller id. An article with fewer readers than ``least`` has no related ones and leaves before any pair
    is formed. Pairs are searched among the readers other than the ``least - 1`` busiest: two related articles
    always share one of those, so a device that opens nearly everything adds to counts but brings no pairs.

    Articles are numbered from the most read on; the last bits of a number tell which of the busiest devices opened
    the article. Each article a device read gets the list of the more read ones beside it, so pairs are counted
    where these short lists meet, and an article with many readers has few articles above it.
    """
    opened = events.where(F.col("eventname") == "Opened").select("deviceid", "content_id").distinct().checkpoint()
    enough = opened.groupBy("content_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    opened = opened.join(broadcast_if_small(enough.select("content_id")), "content_id", "left_semi")
    most = opened.groupBy("deviceid").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "deviceid").limit(least - 1)
    busy = [r.deviceid for r in most.collect()]

    bits = [F.max(F.when(F.col("deviceid") == device, 1 << i).otherwise(0)) for i, device in enumerate(busy)]
    articles = in_order(opened.groupBy("content_id").agg(F.count(F.lit(1)).alias("readers"), sum(bits, F.lit(0)).alias("busy")),
                        F.desc("readers"), F.col("content_id"))
    articles = articles.select("content_id", "readers", (F.col("at") * (1 << len(busy)) + F.col("busy")).alias("number")).checkpoint()

    others = opened.where(~F.col("deviceid").isin(busy)).join(broadcast_if_small(articles.select("content_id", "number")), "content_id")
    read = others.groupBy("deviceid").agg(F.sort_array(F.collect_list("number")).alias("read")).checkpoint()
    expected = read.agg(F.sum(F.size("read") * (F.size("read") - F.lit(1).cast("bigint")) / 2)).first()[0] or 0
    lists = read.select("read", F.posexplode("read").alias("place", "a")).where("place > 0").select("a", F.slice("read", 1, F.col("place")).alias("read"))
    pairs = (lists.repartition(1 + int(expected // PAIRS_A_TASK), "a").select("a", F.explode("read").alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    both_busy = F.bit_count(F.col("a").bitwiseAND(F.col("b")).bitwiseAND(F.lit((1 << len(busy)) - 1)))
    pairs = pairs.select("a", "b", (F.col("n") + both_busy).alias("common_readers")).where(F.col("common_readers") >= least)
    for side in "ab":
        named = articles.select(F.col("number").alias(side), F.col("content_id").alias(f"{side}_id"), F.col("readers").alias(f"{side}_readers"))
        pairs = pairs.join(broadcast_if_small(named), side)
    either = F.col("a_readers") + F.col("b_readers") - F.col("common_readers")
    both_ways = F.array(*[F.struct(F.col(f"{x}_id").alias("content_id"), F.col(f"{y}_id").alias("related_id")) for x, y in ("ab", "ba")])
    found = pairs.select(F.inline(both_ways), "common_readers", (F.col("common_readers") / either).alias("similarity"))
    place = F.row_number().over(Window.partitionBy("content_id").orderBy(F.desc("similarity"), "related_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "content_id", "rank", "related_id", "common_readers", "similarity")


def frequent_reading_paths(events: DataFrame, percent: int = 1, least: int = 10) -> DataFrame:
    """Every order of two or more articles that at least ``percent`` of the devices, and ``least`` of them, follow.

    A device opens an article at its first opening, and follows a path if it opened the articles one strictly
    after the other, whatever it read between. Paths grow by one article a step: two frequent paths of a device
    that overlap in all but their ends form the next one, since every part of a frequent path is frequent too.
    A device holds a path once, and only frequent articles form pairs; their number is at most ``100 / percent``
    times the articles that a device opens on average, so no device brings more than the square of that.
    """
    opened = (events.where((F.col("eventname") == "Opened") & F.col("event_ts").isNotNull())
              .groupBy("deviceid", "content_id").agg(F.min("event_ts").alias("at")).checkpoint())
    total = opened.select("deviceid").distinct().count()
    enough = F.col("devices") >= max(least, -(-total * percent // 100))

    def frequent(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.count(F.lit(1)).alias("devices")).where(enough).checkpoint()

    popular = frequent(opened, "content_id").select("content_id")
    opened = opened.join(broadcast_if_small(popular), "content_id", "left_semi")
    later = opened.select("deviceid", F.col("content_id").alias("next_id"), F.col("at").alias("next_at"))
    steps = opened.join(later, "deviceid").where("at < next_at").select("deviceid", F.array("content_id", "next_id").alias("path"))
    paths = longest = frequent(steps, "path")
    length = 2
    while not longest.isEmpty():
        held = steps.join(broadcast_if_small(longest.select("path")), "path", "left_semi").checkpoint()
        ends = held.select("deviceid", F.slice("path", 1, length - 1).alias("shared"), F.element_at("path", -1).alias("last"))
        steps = (held.withColumn("shared", F.slice("path", 2, length - 1)).join(ends, ["deviceid", "shared"])
                 .select("deviceid", F.concat("path", F.array("last")).alias("path")))
        longest, length = frequent(steps, "path"), length + 1
        paths = paths.union(longest)
    return paths.select("path", F.size("path").alias("length"), "devices", (F.col("devices") / F.lit(total)).alias("share"))
