"""Grouping of duplicate profiles linked by shared identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.text import is_non_empty
from reknock.operators.components import connected_components
from reknock.operators.skew import distinct_keys, lookup_join
from reknock.sources.workspace import Workspace


def linked_profile_groups(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Group profiles that are transitively connected through shared identifiers.

    Such duplicates come from repeated create messages. ``group_id`` is the group's minimum profile
    id, and a profile with no shared identifiers forms a singleton group.
    """
    workspace = Workspace(spark, data_dir, **settings)
    profile_index = workspace.read("profile_index")
    components = connected_components(shared_identifier_edges(profile_index))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_profiles = lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "profile_id"
    )
    return (
        distinct_keys(profile_index, ["profile_id"])
        .join(linked_profiles, "profile_id", "left")
        .select(
            "profile_id",
            F.coalesce("group_id", "profile_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def shared_identifier_edges(profile_index: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each profile of a shared identifier to its minimum profile id.

    This star graph has the same connectivity as all pairs, with only one edge per index row.
    """
    valid_entries = profile_index.filter(
        is_non_empty(F.col("iden_no")) & F.col("profile_id").isNotNull()
    )
    shared_identifiers = (
        valid_entries.groupBy("iden_no")
        .agg(F.min("profile_id").alias("least"), F.max("profile_id").alias("greatest"))
        .filter(F.col("least") < F.col("greatest"))
    )
    edges = lookup_join(valid_entries, shared_identifiers, ["iden_no"], "inner")
    return edges.select(F.col("profile_id").alias("a"), F.col("least").alias("b"))
