"""Account matching queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.matching.groups import group_accounts, build_signature_edges
from starloom.matching.similar import find_similar_accounts
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import CUSTOMERS


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a name and city in any of their versions."""
    customer_versions = FolderSource(spark, data_dir).read(CUSTOMERS)
    return group_accounts(customer_versions, build_signature_edges(customer_versions))


def similar_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate accounts by fuzzy name matching."""
    return find_similar_accounts(FolderSource(spark, data_dir).read(CUSTOMERS))
