"""Consume and deduplicate topic messages."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.functions.text import is_non_empty
from reknock.sources.workspace import Workspace
from reknock.streaming.runner import materialize_stream


def stream_consume_once(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Deduplicate topic messages by payload, write them to ``consumed_messages`` and return them.

    The message id cannot be the deduplication key, because a stale payload is republished under a
    new id. The state store keeps one digest per payload indefinitely, so duplicates are detected
    no matter how late they arrive.
    """
    workspace = Workspace(spark, data_dir, **settings)
    messages_df = (
        workspace.stream("topic_messages")
        .filter(is_non_empty(F.col("payload")))
        .withColumn("payload_sha256", F.sha2("payload", 256))
    )
    locally_deduped_df = messages_df.mapInArrow(
        _deduplicate_adjacent_batches, messages_df.schema
    )
    deduped_df = locally_deduped_df.dropDuplicates(["payload_sha256"])
    consumed_df = materialize_stream(workspace, "consumed_messages", deduped_df)
    return consumed_df.select("payload_sha256", "message_id", "published_at")


def _deduplicate_adjacent_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop payloads already seen in the current or previous Arrow batch of the same task.

    Streaming deduplication has no map-side step before its shuffle, so every duplicate of a hot
    payload would otherwise be sent to a single task.
    """
    previous_digests = pa.array([], pa.string())
    for batch in batches:
        digests = batch["payload_sha256"]
        unique_digests = pc.unique(digests)
        new_digests = unique_digests.filter(
            pc.invert(
                pc.is_in(unique_digests, previous_digests.cast(unique_digests.type))
            )
        )
        yield batch.take(pc.index_in(new_digests, digests))
        previous_digests = unique_digests
