"""Queue audits for requests that runs skip or may resolve incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import has_key
from reknock.operators.resolve import HAS_PROFILE, flag_profiles, is_resolved
from reknock.operators.skew import distinct_keys, lookup_join
from reknock.policy import FAILED, REQUEST_KEY, PENDING, SUCCESS
from reknock.sources.workspace import Workspace


def stranded_requests(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find open requests that runs skip or cannot resolve or send, with the first matching reason."""
    workspace = Workspace(spark, data_dir, **settings)
    status = F.col("profile_status")
    retry_count = F.col("retry_count")
    max_retries = workspace.policy.max_retries
    reason = (
        F.when(~status.eqNullSafe(PENDING), "unknown_status")
        .when(retry_count.isNull(), "no_counter")
        .when(retry_count > max_retries, "over_limit")
        .when(~has_key(), "no_key")
        .when(F.col("force_create").isNull() & (retry_count < max_retries), "no_flag")
    )
    candidates = (
        workspace.read("requests")
        .filter(status.isNull() | ~status.isin(SUCCESS, FAILED))
        .select(*REQUEST_KEY, status, retry_count, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    return (
        flag_profiles(candidates, workspace.read("profile_index"))
        .filter(~is_resolved())
        .withColumnRenamed(HAS_PROFILE, "has_profile")
    )


def merge_conflict_keys(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the keys on which a strict SQL ``MERGE`` of the index into the queue would fail.

    ``source_rows`` is the key's row count in the merge source, the queue joined to the index. It
    is computed by multiplying the counts on each side, without producing the joined rows.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests").filter(has_key())
    request_counts = requests.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("request_rows")
    )
    index_counts = (
        workspace.read("profile_index")
        .groupBy("iden_no")
        .agg(F.count("*").alias("index_rows"))
    )
    return (
        lookup_join(request_counts, index_counts, ["iden_no"], "inner", origin=requests)
        .withColumn("source_rows", F.col("request_rows") * F.col("index_rows"))
        .filter(F.col("source_rows") > 1)
    )


def identifier_type_mismatches(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Find identifiers that exist in the index, but not under the type given in the request.

    Runs join on the identifier alone, so a passport number can match a member card.
    """
    workspace = Workspace(spark, data_dir, **settings)
    join_keys = ["iden_no", "iden_type"]
    requests = workspace.read("requests").filter(
        has_key() & F.col("iden_type").isNotNull()
    )
    index_keys = distinct_keys(workspace.read("profile_index"), join_keys)
    request_counts = requests.groupBy(join_keys).agg(F.count("*").alias("n_requests"))
    unmatched = request_counts.join(index_keys, join_keys, "left_anti")
    index_types = index_keys.withColumnRenamed("iden_type", "index_type")
    return lookup_join(
        unmatched, index_types, ["iden_no"], "inner", origin=requests
    ).select(
        "iden_no", F.col("iden_type").alias("request_type"), "index_type", "n_requests"
    )
