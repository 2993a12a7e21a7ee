"""Customer identity resolution: accounts linked through shared e-mail addresses.

Every account of an address is linked to the address's smallest account, so an
address of n accounts gives n links; the groups are the connected components
of these links, however long the chains between accounts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basecamp.functions.components import connected_components


def normalised_email(column: str = "email"):
    """E-mail with surrounding blanks removed and lower-cased; NULL for NULL or empty addresses."""
    cleaned = F.lower(F.trim(F.col(column)))
    return F.when(cleaned != "", cleaned)


def email_components(stg_customers: DataFrame) -> DataFrame:
    """One row per distinct customer_id with ``cluster_id`` (smallest id of its group) and ``cluster_size``."""
    known = stg_customers.where(F.col("customer_id").isNotNull())
    accounts = known.select("customer_id", normalised_email().alias("address")).where(F.col("address").isNotNull()).distinct()
    smallest = accounts.groupBy("address").agg(F.min("customer_id").alias("first"))
    groups = connected_components(accounts.join(smallest, "address"), "customer_id", "first")
    ids = known.select("customer_id").distinct()
    labels = ids.join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
