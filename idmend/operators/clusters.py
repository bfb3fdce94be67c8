"""Identity clusters: groups of customer ids linked by the identity map or by shared contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.contacts import normalize_email, normalize_phone
from idmend.functions.keys import surrogate_key
from idmend.operators.components import connected_components
from idmend.operators.conversions import drop_blank_customers
from idmend.operators.joins import lookup
from idmend.sources import scratch

# An email or phone number shared by more customers than this is treated as a placeholder.
MAX_SHARING_CUSTOMERS = 20


def assign_clusters(
    members: DataFrame, links: DataFrame, leader_order: Column
) -> DataFrame:
    """Add the `leader` and `n_members` of each `customer_id`'s cluster, as defined by `links` (`a`, `b`).

    The leader is the member with the smallest `leader_order`. An unlinked member is its own leader.
    """
    labels = connected_components(links).withColumnRenamed("id", "customer_id")
    clusters = (
        labels.join(members, "customer_id")
        .groupBy("component")
        .agg(
            F.min_by("customer_id", leader_order).alias("leader"),
            F.count("*").alias("n_members"),
        )
    )
    assignments = lookup(labels, clusters, "component", "inner").drop("component")
    return members.join(assignments, "customer_id", "left").withColumns(
        {
            "leader": F.coalesce("leader", "customer_id"),
            "n_members": F.coalesce("n_members", F.lit(1)),
        }
    )


def identity_clusters(matches: DataFrame) -> DataFrame:
    """Return each id in the identity map with its cluster's smallest id and size, ignoring effective dates."""
    ids = matches.select(
        F.explode(F.array("customer_id", "og_customer_id")).alias("customer_id")
    )
    links = matches.select(
        F.col("customer_id").alias("a"), F.col("og_customer_id").alias("b")
    )
    return assign_clusters(
        drop_blank_customers(ids).distinct(),
        links.filter((F.col("a") != "") & (F.col("b") != "")),
        F.col("customer_id"),
    ).withColumnRenamed("leader", "cluster_id")


def customers_with_first_seen(records: DataFrame) -> DataFrame:
    """Return each non-blank customer id with its earliest record timestamp as `first_seen`."""
    return (
        drop_blank_customers(records)
        .groupBy("customer_id")
        .agg(F.min("recorded_at").alias("first_seen"))
    )


def oldest_first() -> Column:
    return F.struct(F.col("first_seen").isNull(), "first_seen", "customer_id")


def discover_identities(
    records: DataFrame, max_sharing_customers: int = MAX_SHARING_CUSTOMERS
) -> DataFrame:
    """Build open-ended identity map rows that map customers sharing an email or phone to their oldest id.

    Each customer is linked only to the smallest customer id with the same contact detail. This
    yields the same connected components as linking all pairs.
    """
    contacts = F.array(
        F.concat(F.lit("email:"), normalize_email()),
        F.concat(F.lit("phone:"), normalize_phone()),
    )
    pairs = drop_blank_customers(records).select(
        F.col("customer_id").alias("a"), F.explode(contacts).alias("contact")
    )
    customer_contacts = scratch.stage(pairs.dropna().distinct())
    shared_contacts = (
        customer_contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders").between(2, max_sharing_customers))
    )
    links = lookup(customer_contacts, shared_contacts, "contact", "inner")
    return assign_clusters(
        customers_with_first_seen(records), links, oldest_first()
    ).select(
        "customer_id",
        F.col("leader").alias("og_customer_id"),
        surrogate_key("customer_id", "leader").alias("unique_customer_key"),
        F.col("first_seen").cast("date").alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        "n_members",
    )
