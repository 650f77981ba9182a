"""Dead-letter audits: triage, event timelines and sampling for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reknock.functions.states import has_key, is_exhausted, is_retryable
from reknock.operators.resolve import HAS_PROFILE, get_earliest_links, get_profile_times
from reknock.operators.running import running_count
from reknock.operators.skew import distinct_keys, lookup_join
from reknock.policy import REQUEST_KEY
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace

# Request lifecycle events, in tie-break order for events with the same timestamp.
_TIMELINE_EVENT_TYPES = [
    "queued",
    "send_failed",
    "sent",
    "dead_lettered",
    "profile_created",
]


def triage_dead_letters(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Classify each dead letter as recovered if a profile exists, otherwise by its request state.

    ``finding`` is ``recovered``, ``no_key``, ``orphan`` (no longer in the queue), ``retrying``,
    ``exhausted`` or ``inactive``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    dead_letters = workspace.read("dead_letters").select(*REQUEST_KEY, "created_at")
    profiles = get_earliest_links(workspace.read("profile_index"))
    retry_state = (
        F.when(F.some(is_retryable(workspace.policy)), "retrying")
        .when(F.some(is_exhausted(workspace.policy)), "exhausted")
        .otherwise("inactive")
    )
    request_states = (
        workspace.read("requests")
        .groupBy(*REQUEST_KEY)
        .agg(retry_state.alias("standing"))
    )
    finding = (
        F.when(F.col(HAS_PROFILE), "recovered")
        .when(~has_key(), "no_key")
        .otherwise(F.coalesce("standing", F.lit("orphan")))
    )
    joined = lookup_join(
        lookup_join(dead_letters, profiles, ["iden_no"]),
        request_states,
        REQUEST_KEY,
        origin=dead_letters,
    )
    return joined.select(
        *REQUEST_KEY, "created_at", finding.alias("finding"), "profile_at"
    )


def dead_letter_timeline(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Number each dead-lettered request's events in order, from enqueueing to profile creation."""
    workspace = Workspace(spark, data_dir, **settings)
    dead_letters = workspace.read("dead_letters").filter(has_key())
    keys = distinct_keys(dead_letters, REQUEST_KEY)

    def get_rank(event_type: str) -> Column:
        return F.lit(_TIMELINE_EVENT_TYPES.index(event_type))

    def to_events(df: DataFrame, timestamp_col: str, event_rank: Column) -> DataFrame:
        timestamped = df.filter(F.col(timestamp_col).isNotNull())
        return timestamped.select(
            *REQUEST_KEY,
            F.col(timestamp_col).alias("happened_at"),
            event_rank.alias("rank"),
        )

    send_rank = F.when(F.col("delivered"), get_rank("sent")).otherwise(
        get_rank("send_failed")
    )
    queued_events = to_events(
        workspace.read("requests"), "created_at", get_rank("queued")
    )
    send_events = to_events(workspace.read("send_log"), "attempted_at", send_rank)
    profiles = get_profile_times(workspace.read("profile_index"))
    recovered = lookup_join(keys, profiles, ["iden_no"], "inner", origin=dead_letters)
    events = (
        lookup_join(queued_events.union(send_events), keys, REQUEST_KEY, "left_semi")
        .union(to_events(dead_letters, "created_at", get_rank("dead_lettered")))
        .union(to_events(recovered, "profile_at", get_rank("profile_created")))
    )
    # Identical events can be numbered in any order, so break ties by partition ID to limit skew.
    events = materialize(events.withColumn("part", F.spark_partition_id()))
    return running_count(
        events, REQUEST_KEY, ["happened_at", "rank", "part"], "step_no"
    ).select(
        *REQUEST_KEY,
        "step_no",
        F.get(F.lit(_TIMELINE_EVENT_TYPES), "rank").alias("kind"),
        "happened_at",
    )


def sample_dead_letters(
    spark: SparkSession, data_dir: str, per_type: int = 25, **settings
) -> DataFrame:
    """Sample ``per_type`` dead-lettered requests per identifier type for manual review.

    Sampling uses a hash of the key, so it is deterministic and unaffected by duplicates.
    """
    workspace = Workspace(spark, data_dir, **settings)
    keys = (
        workspace.read("dead_letters")
        .filter(has_key())
        .select(F.struct("iden_type").alias("stratum"), *REQUEST_KEY)
        .distinct()
    )
    stratum_sizes = keys.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    return (
        _sample_keys_per_stratum(keys, per_type)
        .join(stratum_sizes, "stratum")
        .select("stratum.iden_type", "draw_no", *REQUEST_KEY, "stratum_size")
    )


def _sample_keys_per_stratum(keys: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` lowest-hash keys in each stratum, ranked as ``draw_no``."""
    key_hash = F.sha2(F.concat_ws("|", *REQUEST_KEY), 256)
    # Up to this threshold, Spark applies the limit in each task before the shuffle. Above it, a
    # window would sort an entire stratum in a single task.
    if sample_size <= int(
        keys.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy("stratum").orderBy(key_hash, "iden_no")
        ranked = keys.withColumn("draw_no", F.row_number().over(window))
    else:
        sort_cols = {
            f"digits_{pos}": F.conv(F.substring(key_hash, pos, 15), 16, 10).cast("long")
            for pos in range(1, 65, 15)
        }
        # Keys with equal hashes concatenate to the same string, so the shorter identifier sorts first.
        sort_cols["tie"] = F.length("iden_no")
        ranked = running_count(
            materialize(keys.withColumns(sort_cols)),
            ["stratum"],
            list(sort_cols),
            "draw_no",
        )
    draw_no = F.col("draw_no")
    return ranked.filter(draw_no <= sample_size).withColumn(
        "draw_no", draw_no.cast("int")
    )
