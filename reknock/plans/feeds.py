"""Batch ingestion of the request feed and the profile index feed."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.states import has_key, is_pending, key_rejection_reason
from reknock.operators.rows import arrivals_to_requests, union_with_source, update_where
from reknock.operators.skew import (
    distinct_keys,
    lookup_join_where,
    repartition_single_file,
)
from reknock.plans.arrivals import get_arrivals_output, loaded_arrivals
from reknock.policy import REQUEST_KEY
from reknock.schemas import REQUEST_CONTENT_COLUMNS
from reknock.session import run_concurrently
from reknock.sources.table import Table
from reknock.sources.workspace import Workspace


def upsert_request_feed(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Upsert the request feed into the queue and return the saved queue.

    Rows already processed by any loader are skipped. Rows with an incomplete key are written to
    ``quarantine/request_feed`` with the rejection reason.
    """
    workspace = Workspace(spark, data_dir, **settings)
    label, feed = f"load-{uuid.uuid4().hex}", workspace.read("request_feed")
    feed = feed.withColumn("reason", key_rejection_reason())
    valid = feed.filter(F.col("reason").isNull())
    queue = upsert_requests(
        workspace.read("requests"), valid, loaded_arrivals(workspace)
    )
    run_concurrently(
        spark,
        lambda: get_arrivals_output(workspace, label).write(
            feed.select("arrival_id").join(
                loaded_arrivals(workspace), "arrival_id", "left_anti"
            )
        ),
        lambda: workspace.quarantine(
            "request_feed", feed.filter(F.col("reason").isNotNull())
        ),
    )
    return workspace.queue.replace(queue, label).read()


def upsert_requests(
    requests: DataFrame, arrivals: DataFrame, loaded_ids: DataFrame
) -> DataFrame:
    """Upsert the latest arrival for each key into the queue, unless it is in ``loaded_ids``.

    New keys are inserted with a full retry budget. Pending requests take the arrival's content but
    keep their retry count and creation time, so resubmitting does not grant extra retries. All
    other requests are unchanged.
    """
    recency = F.struct("received_at", "arrival_id")
    # Spark would infer this filter for only one join. Making it explicit lets both share a shuffle.
    keyed = arrivals.filter(has_key())
    latest = keyed.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.struct("*"), recency).alias("_arrival")
    )

    arrival = F.col("_arrival")
    latest = latest.join(
        loaded_ids, arrival["arrival_id"] == F.col("arrival_id"), "left_anti"
    )
    updates = {name: arrival[name] for name in REQUEST_CONTENT_COLUMNS}
    updates["updated_at"] = arrival["received_at"]
    joined = lookup_join_where(
        repartition_single_file(requests), is_pending(), latest, REQUEST_KEY
    )
    updated = update_where(joined, arrival.isNotNull(), updates).drop("_arrival")

    inserts = latest.join(
        distinct_keys(requests, REQUEST_KEY), list(REQUEST_KEY), "left_anti"
    ).select("_arrival.*")
    return updated.unionByName(arrivals_to_requests(inserts), allowMissingColumns=True)


def merge_index_feed(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Merge new profile links into the index and return the saved ``current_index`` table.

    Links not seen by an earlier merge are also appended to ``profile_index`` in the work
    directory, which runs and reports read. Links with a null identifier are written to
    ``quarantine/profile_links``.
    """
    workspace = Workspace(spark, data_dir, **settings)
    label = f"merge-{workspace.run_id}"
    feed = workspace.read("index_feed")
    links = union_with_source(
        index=workspace.profile_index.read(before=label), feed=feed
    )
    has_identifier = F.col("iden_no").isNotNull()
    output, *_ = run_concurrently(
        spark,
        lambda: workspace.table("current_index").replace(
            resolve_current_links(links.filter(has_identifier))
        ),
        lambda: _append_new_links(
            workspace.profile_index, feed.filter(has_identifier), label
        ),
        lambda: workspace.quarantine("profile_links", links.filter(~has_identifier)),
    )
    return output.read()


def _append_new_links(profile_index: Table, feed: DataFrame, label: str) -> None:
    """Append links with an unseen ``entry_id``, so even late-arriving files are loaded only once."""
    if merges := [
        change for change in profile_index.changes() if change.kind == "append"
    ]:
        seen_ids = reduce(
            DataFrame.union,
            [merge.output.read().select("entry_id") for merge in merges],
        )
        feed = feed.join(seen_ids, "entry_id", "left_anti")
    profile_index.append(feed, label)


def resolve_current_links(links: DataFrame) -> DataFrame:
    """Return the current profile for each identifier in the union of the index and the feed.

    The latest feed row wins, even if its ``profile_id`` is null. Index rows have no
    ``received_at``, so they rank below all feed rows and are ordered by ``created_at``.
    """
    recency = F.struct("received_at", "entry_id", "created_at", "profile_id")
    in_feed = F.col("source") == "feed"
    action = (
        F.when(F.every(in_feed), "inserted")
        .when(F.some(in_feed), "updated")
        .otherwise("kept")
    )
    return links.groupBy("iden_no").agg(
        F.max(recency)["profile_id"].alias("profile_id"),
        F.min("created_at").alias("first_created_at"),
        action.alias("merge_action"),
    )
