"""Jobs that fix issues found by the audits before the affected requests exhaust their retries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.audits.sends import TOPIC_RETENTION_MONTHS, check_deliveries
from reknock.functions.states import has_key, is_pending
from reknock.functions.text import upper_ascii
from reknock.functions.times import timestamp_literal, local_date, month_start
from reknock.matching.identifiers import match_on_normal_form
from reknock.operators.messages import build_messages
from reknock.operators.retries import select_due
from reknock.operators.rows import union_with_source, update_where
from reknock.operators.skew import (
    lookup_join,
    lookup_join_where,
    repartition_single_file,
)
from reknock.operators.spelling import with_parsed_birth_date
from reknock.policy import FAILED, REQUEST_KEY, PENDING, SUCCESS, Policy
from reknock.sources.outbox import RESENT
from reknock.sources.scratch import materialize
from reknock.sources.workspace import Workspace

_REFUNDED_SCHEMA = "attempt_id bigint, iden_no string, event_id string"


def refund_failed_sends(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Refund the retries that pending requests spent on failed sends, and return the refunds.

    Without this, a topic outage dead-letters requests whose messages were rarely delivered. Each
    failed send is refunded once and recorded in ``refunded_sends``. Requests that share a key
    split its failures evenly, rounded down. Retry counts never drop below 0, and counts above the
    limit were set manually and are left unchanged. Total refunds per request are capped at the
    retry limit, so a request whose sends always fail is still dead-lettered eventually.
    """
    workspace = Workspace(spark, data_dir, **settings)
    label = workspace.queue.unfinished("refund-") or f"refund-{workspace.run_id}"
    retry_count = F.col("retry_count")
    n_refunded = F.col("_refunded")
    if not workspace.queue.find(label):
        requests = workspace.read("requests")
        sends = workspace.read("send_log")
        is_eligible = is_pending() & retry_count.between(
            1, workspace.policy.max_retries
        )
        refund_log = workspace.table(
            "refunded_sends", StructType.fromDDL(_REFUNDED_SCHEMA)
        )
        refundable = _select_refundable_sends(
            requests.filter(is_eligible),
            sends,
            refund_log.read_or_empty(),
            workspace.policy,
        )
        workspace.queue.claim(label)
        refund_log.append(refundable, label)

        logged_refunds = (
            refund_log.appended(label)
            if refund_log.find(label)
            else refundable.limit(0)
        )
        shares = logged_refunds.groupBy(*REQUEST_KEY).agg(
            F.max("_share").alias("_share")
        )
        joined = lookup_join_where(
            repartition_single_file(requests), is_eligible, shares, REQUEST_KEY
        ).withColumn(
            "_refunded",
            F.when(F.col("_share").isNotNull(), F.least("_share", retry_count)),
        )
        updates = {
            "retry_count": retry_count - n_refunded,
            "updated_at": timestamp_literal(workspace.clock),
        }
        workspace.queue.replace(
            update_where(joined, n_refunded.isNotNull(), updates), label
        )
    changed = workspace.queue.find(label).read().filter(n_refunded.isNotNull())
    return changed.select(*REQUEST_KEY, retry_count, n_refunded.alias("n_refunded"))


def _select_refundable_sends(
    eligible_requests: DataFrame, sends: DataFrame, refunded: DataFrame, policy: Policy
) -> DataFrame:
    """Return the failed sends to refund, with each key's per-request refund as ``_share``."""
    failed = sends.filter(~F.col("delivered")).select("attempt_id", *REQUEST_KEY)
    unrefunded = failed.join(refunded.select("attempt_id"), "attempt_id", "left_anti")
    combined = union_with_source(
        tried=eligible_requests.select(*REQUEST_KEY),
        unpaid=unrefunded,
        refunded=refunded,
    )

    def count_rows(source: str) -> Column:
        return F.count_if(F.col("source") == source)

    n_refundable = F.least(
        count_rows("unpaid"),
        count_rows("tried") * policy.max_retries - count_rows("refunded"),
    )
    share = F.floor(F.try_divide(n_refundable, count_rows("tried")))
    shares = (
        combined.groupBy(*REQUEST_KEY)
        .agg(share.alias("_share"))
        .filter(F.col("_share") > 0)
    )
    return lookup_join(
        unrefunded, materialize(shares), REQUEST_KEY, "inner", origin=failed
    )


def resend_lost_messages(
    spark: SparkSession,
    data_dir: str,
    kept_months: int = TOPIC_RETENTION_MONTHS,
    **settings,
) -> DataFrame:
    """Write a new message for each open request whose last delivery never reached subscribers.

    These sends were logged as delivered, but are ``lost``, ``unreadable`` or have a
    ``wrong_payload`` in the topic. Resending does not consume a retry. Returns each message's key,
    name and audit finding.
    """
    workspace = Workspace(spark, data_dir, **settings)
    sends = workspace.read("send_log").filter(F.col("delivered") & has_key())
    retention_start = month_start(workspace.clock, kept_months)
    latest = F.max(F.struct("attempted_at", "attempt_id", "finding"))
    failed_deliveries = materialize(
        check_deliveries(sends, workspace.read("topic_messages"), retention_start)
        .groupBy(*REQUEST_KEY)
        .agg(latest["finding"].alias("_finding"))
        .filter(F.col("_finding").isNotNull())
    )
    flagged = workspace.read("requests").filter(F.col("force_create").isNotNull())
    affected = materialize(
        lookup_join(
            flagged.filter(is_pending()), failed_deliveries, REQUEST_KEY, "inner"
        )
    )
    due = select_due(affected, workspace.read("profile_index"), workspace.policy)
    messages = build_messages(due, workspace.clock, workspace.policy, "_finding")
    saved = workspace.outbox.put(workspace.run_id + RESENT, messages).read()
    return saved.select(
        *REQUEST_KEY, "message_name", F.col("_finding").alias("finding")
    )


def correct_misspelt_identifiers(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Rewrite pending identifiers to match the index, so that the next run resolves them.

    Only padding, hyphens, case and Thai digits are corrected, and only if exactly one indexed
    identifier matches. Returns each changed request with its ``misspelt_iden_no``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests")
    original_id = F.col("_misspelt")
    corrected = _correct_identifiers(
        workspace,
        repartition_single_file(requests),
        _find_unambiguous_spellings(workspace, requests),
    )
    saved = workspace.queue.replace(corrected).read()
    return saved.filter(original_id.isNotNull()).select(
        *REQUEST_KEY, original_id.alias("misspelt_iden_no")
    )


def _find_unambiguous_spellings(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Return pending identifiers with exactly one index match, and that match as ``_spelling``."""
    return materialize(
        match_on_normal_form(requests, workspace.read("profile_index"))
        .groupBy("iden_no")
        .agg(F.when(F.count("*") == 1, F.min("index_iden_no")).alias("_spelling"))
        .dropna()
    )


def _correct_identifiers(
    workspace: Workspace, requests: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Apply ``spellings`` to pending requests, keeping each replaced value in ``_misspelt``."""
    is_misspelt = F.col("_spelling").isNotNull()
    joined = lookup_join_where(
        requests, is_pending(), spellings, ["iden_no"]
    ).withColumn("_misspelt", F.when(is_misspelt, F.col("iden_no")))
    updates = {
        "iden_no": F.col("_spelling"),
        "updated_at": timestamp_literal(workspace.clock),
    }
    return update_where(joined, is_misspelt, updates).drop("_spelling")


def repair_birth_dates(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Normalize the birth dates of pending force-create requests to Gregorian ``yyyy-MM-dd``.

    Handles padding, time components, ``dd/MM/yyyy`` and Buddhist years. Unparseable and future
    dates are left unchanged. Returns each changed request with the original value as
    ``written_birth_date``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    repaired = _correct_birth_dates(
        workspace, repartition_single_file(workspace.read("requests"))
    )
    original_date = F.col("_written")
    changed = workspace.queue.replace(repaired).read().filter(original_date.isNotNull())
    return changed.select(
        *REQUEST_KEY, "birth_date", original_date.alias("written_birth_date")
    )


def _correct_birth_dates(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Normalize pending force-create birth dates, keeping each replaced value in ``_written``."""
    today = local_date(
        timestamp_literal(workspace.clock), workspace.policy.utc_offset_hours
    )
    parsed_date = F.col("_born")
    original_date = F.col("_written")
    is_pending_forced = is_pending() & F.col("force_create")
    needs_reformat = (parsed_date <= today) & (
        parsed_date.cast("string") != F.col("birth_date")
    )
    parsed = with_parsed_birth_date(requests, "_born").withColumn(
        "_written", F.when(is_pending_forced & needs_reformat, F.col("birth_date"))
    )
    updates = {
        "birth_date": parsed_date.cast("string"),
        "updated_at": timestamp_literal(workspace.clock),
    }
    return update_where(parsed, original_date.isNotNull(), updates).drop("_born")


def release_stranded_requests(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Fix requests that runs skip because of a malformed status or a null retry count.

    A status is trimmed and uppercased if the result is a known status. A pending request's null
    retry count is backfilled with its number of logged sends, capped at the retry limit. Returns
    each changed request with its previous status and retry count.
    """
    workspace = Workspace(spark, data_dir, **settings)
    saved = workspace.queue.replace(
        _release_stranded(
            workspace, repartition_single_file(workspace.read("requests"))
        )
    ).read()
    changed = saved.filter(F.col("_former").isNotNull())
    return changed.select(*REQUEST_KEY, "profile_status", "retry_count", "_former.*")


def _normalize_status() -> Column:
    status = F.col("profile_status")
    normalized = upper_ascii(F.trim(status))
    return F.when(normalized.isin(PENDING, SUCCESS, FAILED), normalized).otherwise(
        status
    )


def _release_stranded(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Normalize statuses and backfill retry counts, keeping replaced values in ``_former``."""
    status = F.col("profile_status")
    retry_count = F.col("retry_count")
    normalized_status = _normalize_status()
    needs_backfill = retry_count.isNull() & (normalized_status == PENDING)

    send_counts = (
        workspace.read("send_log")
        .groupBy(*REQUEST_KEY)
        .agg(F.count("*").alias("_sends"))
    )
    retries_used = F.least(F.zeroifnull("_sends"), F.lit(workspace.policy.max_retries))
    previous_values = F.struct(
        status.alias("former_status"), retry_count.alias("former_retry_count")
    )
    joined = lookup_join_where(
        requests, needs_backfill, send_counts, REQUEST_KEY
    ).withColumn(
        "_former",
        F.when(needs_backfill | (normalized_status != status), previous_values),
    )
    is_changed = F.col("_former").isNotNull()
    updates = {
        "profile_status": normalized_status,
        "retry_count": F.when(needs_backfill, retries_used).otherwise(retry_count),
        "updated_at": timestamp_literal(workspace.clock),
    }
    return update_where(joined, is_changed, updates).drop("_sends")


def repair_queue(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Release stranded requests, correct identifiers and repair birth dates in a single write.

    Equivalent to running the three jobs in that order, but avoids rewriting the whole queue three
    times to change a few rows. Returns each changed request with a flag for each repair.
    """
    workspace = Workspace(spark, data_dir, **settings)
    requests = workspace.read("requests")
    spellings = _find_unambiguous_spellings(
        workspace, requests.withColumn("profile_status", _normalize_status())
    )
    repaired = _correct_birth_dates(
        workspace,
        _correct_identifiers(
            workspace,
            _release_stranded(workspace, repartition_single_file(requests)),
            spellings,
        ),
    )
    saved = workspace.queue.replace(repaired).read()
    return saved.select(
        *REQUEST_KEY,
        F.col("_former").isNotNull().alias("released"),
        F.col("_misspelt").isNotNull().alias("respelt"),
        F.col("_written").isNotNull().alias("redated"),
    ).filter("released OR respelt OR redated")
