"""Adventures that share customers, to suggest a next trip.

Two adventures are compared only through a customer who booked both, so the
work follows the pairs that exist.  A customer with very many adventures, such as
a shared walk-in account, would make all of them in one task.
Their adventures are therefore split into blocks, and each two blocks meet
under a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def shared_customers(booked: DataFrame, block: int = 256) -> DataFrame:
    """Pairs of adventures (``first`` < ``second``) with the number of customers who booked both.

    ``booked`` has distinct ``customer_id`` and ``adventure_id``.  At most about
    ``block`` adventures of a customer meet as many others in one task.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64("adventure_id"), F.col("blocks")).cast("int")
    dealt = booked.withColumn("blocks", blocks).withColumn("own", own)
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("customer_id", F.col("own").alias("i"), others.alias("j"), F.col("adventure_id").alias("first"))
    right = dealt.select("customer_id", others.alias("i"), F.col("own").alias("j"), F.col("adventure_id").alias("second"))
    pairs = left.join(right, ["customer_id", "i", "j"]).where("first < second")
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("shared_customers"))


def adventures_booked_together(adventures: DataFrame, bookings: DataFrame, k: int = 5, block: int = 256) -> DataFrame:
    """For each adventure, the ``k`` active ones whose customers overlap most with its own.

    overlap is the customers who booked both over those who booked at least
    one.  Any booking counts, whatever its status and however often; rows without
    a customer or an adventure don't.  Equal overlaps are ordered by the smaller id.  An
    adventure that shares no customer with an active one has no row.
    """
    catalogue = adventures.groupBy("adventure_id").agg(F.bool_or("is_active").alias("is_active"))
    booked = bookings.where(F.col("customer_id").isNotNull()).select("customer_id", "adventure_id").distinct()
    booked = booked.join(catalogue.select("adventure_id"), "adventure_id", "left_semi")
    pairs = shared_customers(booked, block)
    both = F.inline(F.array(
        F.struct(F.col("first").alias("adventure_id"), F.col("second").alias("suggested_adventure_id")),
        F.struct(F.col("second").alias("adventure_id"), F.col("first").alias("suggested_adventure_id")),
    ))
    customers = booked.groupBy("adventure_id").agg(F.count(F.lit(1)).alias("customers"))
    own = customers.select("adventure_id", F.col("customers").alias("own"))
    theirs = customers.join(catalogue.where("is_active"), "adventure_id", "left_semi")
    theirs = theirs.select(F.col("adventure_id").alias("suggested_adventure_id"), F.col("customers").alias("theirs"))
    overlap = F.col("shared_customers") / (F.col("own") + F.col("theirs") - F.col("shared_customers"))
    scored = pairs.select("shared_customers", both).join(theirs, "suggested_adventure_id").join(own, "adventure_id").withColumn("overlap", overlap)
    order = Window.partitionBy("adventure_id").orderBy(F.desc("overlap"), "suggested_adventure_id")
    ranked = scored.withColumn("suggestion_rank", F.row_number().over(order)).where(F.col("suggestion_rank") <= k)
    return ranked.select("adventure_id", "suggestion_rank", "suggested_adventure_id", "shared_customers", "overlap")
