"""Heavy-hitter detection for identifiers in the request queue."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reknock.sources.workspace import Workspace

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def approx_heavy_identifiers(
    spark: SparkSession, data_dir: str, share: float = 0.001, **settings
) -> DataFrame:
    """Return every identifier with more than ``share`` of the requests, and its estimated count.

    Scans the table once and shuffles only frequent-items sketches. A sketch never undercounts,
    and overcounts by less than half of ``share``, so no heavy hitter is missed.
    """
    workspace = Workspace(spark, data_dir, **settings)
    max_items_tracked = math.ceil(8 / share)
    top_k = math.ceil(2 / share)
    identifiers = workspace.read("requests").select("iden_no").dropna()
    sketches = identifiers.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(iden_no, {max_items_tracked})").alias(
            "sketch"
        ),
    )
    # Spark fails when combining zero sketches. Grouping makes empty input return no rows instead.
    merged = sketches.groupBy(F.col("n") > 0).agg(
        F.sum("n").alias("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(top_items.alias("iden_no", "est_requests"), "n_total").filter(
        F.col("est_requests") > share * F.col("n_total")
    )
