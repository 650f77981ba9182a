"""Attribution and conversion reports that link sent messages to profile creation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import has_key
from reknock.functions.times import local_month
from reknock.operators.resolve import get_profile_times
from reknock.operators.rows import union_with_source
from reknock.operators.running import running_count
from reknock.operators.skew import distinct_keys, lookup_join
from reknock.policy import REQUEST_KEY
from reknock.sources.workspace import Workspace

_SEND_ORDER = ("attempted_at", "attempt_id")


def attribute_profiles_to_sends(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Attribute each queued identifier's profile to the last prior delivered message, if any."""
    workspace = Workspace(spark, data_dir, **settings)
    profiles = get_profile_times(workspace.read("profile_index"))
    sends = workspace.read("send_log").filter("delivered")
    last_sends = last_sends_before_profile(sends, profiles, "iden_no")
    return (
        profiles.join(
            distinct_keys(workspace.read("requests"), ["iden_no"]),
            "iden_no",
            "left_semi",
        )
        .join(last_sends, "iden_no", "left")
        .select(
            "iden_no",
            "profile_at",
            F.zeroifnull("n_prior_sends").alias("n_prior_sends"),
            "attempt_id",
            "attempted_at",
            "message_name",
        )
    )


def retry_conversion_funnel(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compute the conversion rate of a request's first, second and later delivered messages.

    A message converts if it is its request's last one before the profile is created. A rate that
    is still high at the retry limit suggests that more retries would be worthwhile.
    """
    workspace = Workspace(spark, data_dir, **settings)
    sends = (
        workspace.read("send_log")
        .filter(F.col("delivered") & has_key())
        .select(*REQUEST_KEY, *_SEND_ORDER, "message_name")
    )
    conversions = last_sends_before_profile(
        sends, get_profile_times(workspace.read("profile_index")), *REQUEST_KEY
    )
    funnel_events = union_with_source(
        sent=running_count(sends, REQUEST_KEY, _SEND_ORDER, "send_no").select(
            "message_name", "send_no"
        ),
        converted=conversions.select(
            "message_name", F.col("n_prior_sends").alias("send_no")
        ),
    )
    return (
        funnel_events.groupBy("message_name", "send_no")
        .agg(
            F.count_if(F.col("source") == "sent").alias("n_sends"),
            F.count_if(F.col("source") == "converted").alias("n_converted"),
        )
        .withColumn("conversion_rate", F.col("n_converted") / F.col("n_sends"))
    )


def sends_after_profile(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count messages delivered after the profile already existed, by local month and message name.

    Each one risks creating a duplicate profile. ``n_keyless`` counts those from requests without
    an event ID, which no run can resolve.
    """
    workspace = Workspace(spark, data_dir, **settings)
    sends = workspace.read("send_log").filter("delivered")
    month = local_month(F.col("attempted_at"), workspace.policy.utc_offset_hours)
    is_redundant = F.col("attempted_at") > F.col("profile_at")
    return (
        lookup_join(
            sends, get_profile_times(workspace.read("profile_index")), ["iden_no"]
        )
        .groupBy(month.alias("run_month"), "message_name")
        .agg(
            F.count("*").alias("n_sends"),
            F.count_if(is_redundant).alias("n_needless"),
            F.count_if(is_redundant & F.col("event_id").isNull()).alias("n_keyless"),
            F.count_distinct(F.when(is_redundant, F.col("iden_no"))).alias(
                "n_identifiers"
            ),
        )
    )


def last_sends_before_profile(
    sends: DataFrame, profiles: DataFrame, *group_keys: str
) -> DataFrame:
    """Return each group's latest send at or before the profile time, with ``n_prior_sends``.

    An identifier has one profile time, so this as-of join is a lookup followed by an aggregation.
    """
    return (
        lookup_join(sends, profiles, ["iden_no"], "inner")
        .filter(F.col("attempted_at") <= F.col("profile_at"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_prior_sends"),
            F.max(F.struct(*_SEND_ORDER, "message_name")).alias("latest"),
        )
        .select(*group_keys, "n_prior_sends", "latest.*")
    )
