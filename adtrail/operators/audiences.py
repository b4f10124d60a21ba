"""Audiences: how often people see an ad, and who resembles those who click.

Both rest on persons, not devices.  Every count is a partial aggregate, so neither an order that a
third of the log belongs to nor a person built around a shared id gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators.joins import spread_join
from adtrail.session import checkpoint_root


def delivered(mode: int) -> Column:
    """True for rows of an effective impression (mode 2) or click (mode 3)."""
    return F.coalesce((F.col("requestmode") == mode) & (F.col("iseffective") == 1), F.lit(False))


def reach_frequency(events: DataFrame) -> DataFrame:
    """``(adorderid, frequency, people, clickers)`` from log rows with their person ``user_id``.

    A person's frequency is the number of distinct sessions in which an order was shown to them.
    """
    sessions = (events.filter((F.col("adorderid") != 0) & (delivered(2) | delivered(3)))
                .groupBy("user_id", "adorderid", "sessionid")
                .agg(F.max(delivered(2)).alias("shown"), F.max(delivered(3)).alias("clicked")))
    people = sessions.groupBy("user_id", "adorderid").agg(
        F.count_if("shown").alias("frequency"), F.max("clicked").alias("clicked"))
    return (people.filter("frequency > 0").groupBy("adorderid", "frequency")
            .agg(F.count("*").alias("people"), F.count_if("clicked").alias("clickers")))


def lookalikes(people: DataFrame, tags: DataFrame, clickers: DataFrame) -> DataFrame:
    """``(user_id, score)`` of everyone in ``people`` who is not in ``clickers``: the log-odds of
    each of their tags among clickers against all others, added up.

    ``tags`` has one row per ``(user_id, tag)``.  Someone without tags scores 0.
    """
    checkpoint_root(people.sparkSession)
    marked = people.select("user_id").distinct().join(
        clickers.select("user_id", F.lit(True).alias("clicked")).distinct(), "user_id", "left").select(
            "user_id", F.col("clicked").isNotNull().alias("clicked")).checkpoint()
    n_clickers, n_others = marked.agg(F.count_if("clicked"), F.count_if(~F.col("clicked"))).first()
    carried = tags.select("user_id", "tag").join(marked, "user_id").checkpoint()
    counts = carried.groupBy("tag").agg(F.count("*").alias("n"), F.count_if("clicked").alias("s")).checkpoint()
    affinity = (F.log((F.col("s") + 1) / F.lit(n_clickers + 2.0))
                - F.log((F.col("n") - F.col("s") + 1) / F.lit(n_others + 2.0)))
    # Nearly everyone carries some tags, so these stay out of the shuffle.
    total = counts.agg(F.sum("n")).first()[0] or 0
    others = carried.filter(~F.col("clicked")).select("user_id", "tag")
    scores = (spread_join(others, counts.select("tag", affinity.alias("affinity")), "tag",
                          counts, total)
              .groupBy("user_id").agg(F.sum("affinity").alias("score")))
    return (marked.filter(~F.col("clicked")).join(scores, "user_id", "left")
            .select("user_id", F.coalesce("score", F.lit(0.0)).alias("score")))
