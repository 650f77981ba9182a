"""Fuzzy matching of pending identifiers that miss the profile index due to formatting or typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import is_pending
from reknock.functions.text import is_non_empty, normal_identifier
from reknock.operators.skew import lookup_join
from reknock.operators.spelling import with_deletion_hashes
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace


def normalized_identifier_matches(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Pair each unmatched pending identifier with the indexed ones equal to it after normalization.

    Normalization ignores spaces, tabs, hyphens and ASCII case, and equates Thai and ASCII digits.
    """
    workspace = Workspace(spark, data_dir, **settings)
    return match_on_normal_form(
        workspace.read("requests"), workspace.read("profile_index")
    )


def match_on_normal_form(requests: DataFrame, profile_index: DataFrame) -> DataFrame:
    """Join each unmatched pending ``iden_no`` to every ``index_iden_no`` on ``normal_form``."""
    pending = _select_pending_identifiers(requests)
    indexed = _select_indexed_identifiers(profile_index)

    def with_normal_form(identifiers: DataFrame) -> DataFrame:
        normal_form = normal_identifier(F.col("iden_no"))
        return identifiers.withColumn("normal_form", normal_form).filter(
            F.col("normal_form") != ""
        )

    return lookup_join(
        with_normal_form(_count_unmatched_identifiers(pending, indexed)),
        with_normal_form(indexed).withColumnRenamed("iden_no", "index_iden_no"),
        ["normal_form"],
        "inner",
        origin=with_normal_form(pending),
    ).select("iden_no", "index_iden_no", "normal_form", "n_requests")


def one_edit_identifier_matches(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Pair each unmatched pending identifier with every indexed one at Levenshtein distance 1.

    An edit inserts, deletes or substitutes one code point. Strings one edit apart become equal
    after deleting at most one character from each, so an equi-join on these deletion variants
    finds every pair. Unlike a prefix or suffix, which millions of phone numbers or email addresses
    can share, a deletion variant is shared only by near-identical strings.
    """
    workspace = Workspace(spark, data_dir, **settings)
    indexed = materialize(_select_indexed_identifiers(workspace.read("profile_index")))
    unmatched = materialize(
        _count_unmatched_identifiers(
            _select_pending_identifiers(workspace.read("requests")), indexed
        )
    )

    # Run the large join on hashes only, then join the strings back to verify the few candidates.
    hashed_unmatched = unmatched.withColumn("typed", F.xxhash64("iden_no"))
    hashed_indexed = indexed.withColumn("stored", F.xxhash64("iden_no"))
    return (
        _generate_edit_variants(hashed_unmatched, "typed")
        .join(_generate_edit_variants(hashed_indexed, "stored"), "form")
        .join(hashed_unmatched, "typed")
        .join(hashed_indexed.withColumnRenamed("iden_no", "index_iden_no"), "stored")
        .filter(F.levenshtein("iden_no", "index_iden_no", 1) == 1)
        .select("iden_no", "index_iden_no", "n_requests")
        .distinct()
    )


def _generate_edit_variants(identifiers: DataFrame, hash_column: str) -> DataFrame:
    variants = with_deletion_hashes(identifiers, "iden_no", "form")
    # Force a sort-merge join: Spark's size estimate ignores the fan-out and could pick a broadcast.
    return variants.select(hash_column, "form").hint("merge")


def _select_pending_identifiers(requests: DataFrame) -> DataFrame:
    return requests.filter(is_pending() & is_non_empty(F.col("iden_no"))).select(
        "iden_no"
    )


def _select_indexed_identifiers(profile_index: DataFrame) -> DataFrame:
    return (
        profile_index.filter(is_non_empty(F.col("iden_no")))
        .select("iden_no")
        .distinct()
    )


def _count_unmatched_identifiers(pending: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return the pending identifiers with no exact match in the index, with ``n_requests``."""
    request_counts = pending.groupBy("iden_no").agg(F.count("*").alias("n_requests"))
    return request_counts.join(indexed, "iden_no", "left_anti")
