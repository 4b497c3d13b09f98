"""Group directly or transitively linked accounts using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import trim_lower
from starloom.operators.components import find_connected_components
from starloom.operators.lookup import lookup


def build_signature_edges(customer_versions: DataFrame) -> DataFrame:
    """Build edges between accounts that ever had the same trimmed, lowercased name and city.

    Each account is linked only to the minimum id with the same signature. This yields the same
    components as linking all pairs, with just one edge each.
    """
    signature = F.struct(
        trim_lower("name").alias("name"), trim_lower("city").alias("city")
    )
    signatures = customer_versions.select(
        "customer_id", signature.alias("signature")
    ).where("customer_id IS NOT NULL AND signature.name != '' AND signature.city != ''")
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .where("lowest < highest")
    )
    return lookup(signatures, shared_signatures, "signature", "inner").select(
        "customer_id", "lowest"
    )


def group_accounts(customer_versions: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each account with its group's minimum id and size; unlinked accounts are singletons."""
    components = find_connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        customer_versions.select("customer_id")
        .where(F.isnotnull("customer_id"))
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return lookup(members, group_sizes, "group_id").fillna({"group_size": 1})
