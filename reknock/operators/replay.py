"""Compute the result of a series of runs in a single pass.

Given the run at which a request is enqueued and the run at which its profile becomes available,
its lifecycle follows from its retry count: every run retries it until it is resolved or reaches
the retry limit. A backfill therefore needs the same few joins for a hundred runs as for one,
whereas executing the runs sequentially would rewrite the queue each time.

Runs are numbered from 0, and the total number of runs is the sentinel for "never". A request's
lifecycle is described by three run numbers:

    _joins          the first run in which the request is in the queue
    _retried_until  the first run, at or after _joins, that does not retry it
    _due_until      the first run that no longer selects it; the request is exhausted in runs
                    [_retried_until, _due_until)
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reknock.functions.states import has_key, is_exhausted, is_retryable
from reknock.functions.times import format_iso_timestamp, from_micros
from reknock.operators.dead_letters import to_dead_letters
from reknock.operators.messages import message_columns
from reknock.operators.resolve import resolution_updates
from reknock.operators.rows import arrivals_to_requests, update_where
from reknock.operators.skew import lookup_join, lookup_join_where
from reknock.policy import REQUEST_KEY, PENDING, Policy

RUN_NO = "_run_no"

_LIFECYCLE_COLUMNS = ("_joins", "_retried_until", "_due_until")
_TOTAL_COLUMNS = ("_messages", "_dead_lettered_at")


class Replay:
    """Replay a series of runs at ``clocks``, the run times in ascending epoch microseconds.

    ``final_queue`` performs the main computation. The other methods derive their output from its
    materialized result.
    """

    def __init__(self, clocks: Sequence[int], policy: Policy) -> None:
        self._micros = list(clocks)
        self._clocks = F.lit(self._micros).cast("array<bigint>")
        self._never = F.lit(len(clocks))
        self._policy = policy

    def final_queue(
        self,
        requests_df: DataFrame,
        request_feed_df: DataFrame,
        profile_index_df: DataFrame,
        index_feed_df: DataFrame,
    ) -> DataFrame:
        """Return the queue after the last run, with the lifecycle columns added.

        Before each run, all feed rows received up to that time are added to the queue or index.
        """
        queue_df = self._queue(requests_df, request_feed_df)
        links_df = self._links(profile_index_df, index_feed_df)
        lifecycle_df = self._with_lives(lookup_join(queue_df, links_df, ["iden_no"]))
        retry_updates = {
            "retry_count": F.col("retry_count") + _n_retries(),
            "updated_at": self._clock(F.col("_retried_until") - 1),
        }
        # Every run refreshes the timestamp of resolved requests, so the last run's time applies.
        resolved_updates = resolution_updates(
            self._clock(self._never - 1), self._policy
        )
        lifecycle_df = update_where(lifecycle_df, _n_retries() > 0, retry_updates)
        return update_where(
            lifecycle_df, F.col("_resolves") < self._never, resolved_updates
        ).drop("_resolves")

    def messages(self, final_queue_df: DataFrame) -> DataFrame:
        """Return the outbox messages of all runs, with the run number in ``RUN_NO``."""
        run_numbers = _explode_runs(F.col("_joins"), F.col("_retried_until"))
        sent_df = final_queue_df.filter(_n_messages() > 0).withColumn(
            RUN_NO, run_numbers
        )
        iso_timestamps = [
            format_iso_timestamp(from_micros(micros), self._policy.utc_offset_hours)
            for micros in self._micros
        ]
        timestamp = F.get(F.lit(iso_timestamps).cast("array<string>"), RUN_NO)
        return sent_df.select(*message_columns(timestamp), RUN_NO)

    def rejects(self, final_queue_df: DataFrame) -> DataFrame:
        """Return each run's rejects (null ``force_create``) as of that run's end, with ``RUN_NO``."""
        rejected_df = final_queue_df.filter(
            F.col("force_create").isNull() & (_n_retries() > 0)
        )
        run_numbers = _explode_runs(F.col("_joins"), F.col("_retried_until"))
        state_after_run = {
            "profile_status": F.lit(PENDING),
            "retry_count": F.col("retry_count")
            - (F.col("_retried_until") - 1 - F.col(RUN_NO)),
            "updated_at": self._clock(F.col(RUN_NO)),
        }
        return (
            rejected_df.withColumn(RUN_NO, run_numbers)
            .withColumns(state_after_run)
            .drop(*_LIFECYCLE_COLUMNS, *_TOTAL_COLUMNS)
        )

    def new_dead_letters(
        self, final_queue_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        """Return the dead letters that the runs append to ``stored_df``.

        Keys that contain a null are appended again by every run.
        """
        first_exhausted_run = F.col("_retried_until")
        run_numbers = _explode_runs(
            first_exhausted_run,
            F.when(has_key(), first_exhausted_run + 1).otherwise(F.col("_due_until")),
        )
        exhausted_df = lookup_join(
            final_queue_df.filter(_exhausts_retries()),
            _first_seen(final_queue_df, stored_df),
            REQUEST_KEY,
        )
        dead_lettered_df = exhausted_df.filter(_is_dead_lettered()).withColumn(
            RUN_NO, run_numbers
        )
        return to_dead_letters(
            dead_lettered_df, self._clock(F.col(RUN_NO)), self._policy
        )

    def history(self, final_queue_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Replace the final queue's lifecycle columns with ``_messages`` and ``_dead_lettered_at``.

        If the requests came from an earlier replay's history, both columns carry over from it.
        """
        previous_totals = {
            c: F.col(c) if c in final_queue_df.columns else F.lit(None)
            for c in _TOTAL_COLUMNS
        }
        recorded_at = F.when(_is_dead_lettered(), self._clock(F.col("_retried_until")))
        totals = {
            "_messages": F.zeroifnull(previous_totals["_messages"].cast("long"))
            + _n_messages(),
            "_dead_lettered_at": F.coalesce(
                previous_totals["_dead_lettered_at"], recorded_at
            ),
        }
        joined_df = lookup_join_where(
            final_queue_df,
            _exhausts_retries(),
            _first_seen(final_queue_df, stored_df),
            REQUEST_KEY,
        )
        return joined_df.withColumns(totals).drop(*_LIFECYCLE_COLUMNS, "_first_seen")

    def _queue(self, requests_df: DataFrame, request_feed_df: DataFrame) -> DataFrame:
        """Return all requests enqueued by the last run, with their first run in ``_joins``."""
        enqueue_run = self._first_run_from(F.col("updated_at"))
        arrivals_df = arrivals_to_requests(request_feed_df).withColumn(
            "_joins", enqueue_run
        )
        return requests_df.withColumn("_joins", F.lit(0)).unionByName(
            arrivals_df.filter(F.col("_joins") < self._never), allowMissingColumns=True
        )

    def _links(
        self, profile_index_df: DataFrame, index_feed_df: DataFrame
    ) -> DataFrame:
        """Return each linked identifier with ``_linked``, the first run in which it is indexed."""
        existing_df = profile_index_df.select("iden_no", F.lit(0).alias("run"))
        incoming_df = index_feed_df.select(
            "iden_no", self._first_run_from(F.col("received_at"))
        )
        return (
            existing_df.union(incoming_df)
            .groupBy("iden_no")
            .agg(F.min("run").alias("_linked"))
        )

    def _with_lives(self, queue_df: DataFrame) -> DataFrame:
        """Add the remaining lifecycle columns and ``_resolves``, the first resolving run."""
        enqueue_run = F.col("_joins")
        resolve_run = F.col("_resolves")
        max_retries = self._policy.max_retries
        first_resolvable_run = F.when(F.col("event_id").isNotNull(), F.col("_linked"))
        is_due = is_retryable(self._policy) | is_exhausted(self._policy)
        # Cap the remaining retries at the number of runs, even for a very negative retry count.
        retries_left = (
            max_retries - F.greatest("retry_count", max_retries - self._never)
        ).cast("int")
        retried_until = F.least(enqueue_run + retries_left, resolve_run)
        return (
            queue_df.withColumn(
                "_resolves",
                F.greatest(enqueue_run, F.coalesce(first_resolvable_run, self._never)),
            )
            .withColumn(
                "_retried_until", F.when(is_due, retried_until).otherwise(enqueue_run)
            )
            .withColumn(
                "_due_until", F.when(is_due, resolve_run).otherwise(enqueue_run)
            )
            .drop("_linked")
        )

    def _first_run_from(self, timestamp: Column) -> Column:
        return F.size(
            F.filter(
                self._clocks, lambda run_micros: run_micros < F.unix_micros(timestamp)
            )
        )

    def _clock(self, run_no: Column) -> Column:
        return F.timestamp_micros(F.get(self._clocks, run_no))


def _first_seen(final_queue_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the first run in which each key is exhausted, or -1 if it is in ``stored_df``."""
    return (
        final_queue_df.filter(_exhausts_retries())
        .select(*REQUEST_KEY, F.col("_retried_until").alias("run"))
        .union(stored_df.select(*REQUEST_KEY, F.lit(-1)))
        .groupBy(*REQUEST_KEY)
        .agg(F.min("run").alias("_first_seen"))
    )


def _is_dead_lettered() -> Column:
    """Check whether the request exhausts its retries while no dead letter matches its key."""
    return _exhausts_retries() & (
        ~has_key() | (F.col("_first_seen") == F.col("_retried_until"))
    )


def _exhausts_retries() -> Column:
    return F.col("_retried_until") < F.col("_due_until")


def _n_retries() -> Column:
    return F.col("_retried_until") - F.col("_joins")


def _n_messages() -> Column:
    return F.when(F.col("force_create").isNotNull(), _n_retries()).otherwise(0)


def _explode_runs(start_run: Column, stop_run: Column) -> Column:
    return F.explode(F.sequence(start_run, stop_run - 1))
