"""Approximate monthly reach and latency metrics from the send log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reknock.functions.times import local_month
from reknock.sources.workspace import Workspace

# HyperLogLog with 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_LOG2_REGISTERS = 14

# Latency quantiles to report, and their accuracy (the inverse of the relative rank error).
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
_RANK_ACCURACY = 2_000


def approx_identifiers_reached(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct identifiers reached by messages.

    One HyperLogLog sketch per month is saved to ``reach_summaries``. The sketches are mergeable,
    so ``estimate_reach`` can query any range of months even after the log has been deleted.
    """
    workspace = Workspace(spark, data_dir, **settings)
    # The sketch ignores empty strings, so hash the identifier first.
    sketch = F.hll_sketch_agg(F.xxhash64("iden_no"), _LOG2_REGISTERS)
    monthly_sketches = (
        workspace.read("send_log")
        .filter(F.col("delivered") & F.col("iden_no").isNotNull())
        .groupBy(_run_month(workspace))
        .agg(F.count("*").alias("n_sends"), sketch.alias("summary"))
    )
    cumulative_sketch = F.hll_union_agg("summary").over(Window.orderBy("run_month"))
    return (
        workspace.table("reach_summaries")
        .replace(monthly_sketches)
        .read()
        .select(
            "run_month",
            "n_sends",
            F.hll_sketch_estimate("summary").alias("est_identifiers"),
            F.hll_sketch_estimate(cumulative_sketch).alias("est_identifiers_to_date"),
        )
    )


def estimate_reach(sketches: DataFrame, first_month: str, last_month: str) -> int:
    """Estimate the distinct identifiers reached in an inclusive range of ``yyyy-MM`` months."""
    sketches_in_range = sketches.filter(
        F.col("run_month").between(first_month, last_month)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("summary"))
    ).first()[0]


def approx_send_latency(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate the median and tail latency of sends to the topic, by month and delivery status."""
    workspace = Workspace(spark, data_dir, **settings)
    quantiles = F.percentile_approx(
        "latency_ms", list(_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        workspace.read("send_log")
        .filter(F.col("latency_ms").isNotNull())
        .groupBy(_run_month(workspace), "delivered")
        .agg(
            F.count("*").alias("n_attempts"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def _run_month(workspace: Workspace) -> Column:
    return local_month(F.col("attempted_at"), workspace.policy.utc_offset_hours).alias(
        "run_month"
    )
