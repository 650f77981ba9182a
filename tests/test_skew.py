"""Skew-aware operators must match their standard equivalents and spread hot keys across tasks."""

import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reknock.audits.dead_letters import sample_dead_letters
from reknock.audits.sends import delivery_topic_audit
from reknock.operators.components import connected_components
from reknock.operators.medians import exact_medians
from reknock.operators.running import running_count, running_min, running_sum
from reknock.operators.skew import (
    HOT_KEY_ROWS_CONF,
    find_hot_keys,
    lookup_join,
    lookup_join_where,
    missing_keys,
    repartition_single_file,
)
from tests.compare import to_multiset, to_records
from tests.made_up import CLOCK

N_ROWS = 30_000


@pytest.fixture
def skewed(spark, configure):
    """Key 0 and the null key each hold a third of the rows. AQE is off to prevent coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": 32,
            HOT_KEY_ROWS_CONF: 1_000,
        }
    )
    return spark.range(N_ROWS, numPartitions=32).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 2000 + 1 END AS key",
        "timestamp_seconds(pmod(hash(id), 3)) AS at",
        "pmod(hash(id, 1), 1000) AS amount",
    )


@pytest.fixture
def even_keys(spark):
    return spark.range(0, 2000, 2).selectExpr("id AS key", "id * 10 AS found")


def largest_partition_share(df) -> float:
    partition_sizes = to_multiset(df.withColumn("task", F.spark_partition_id()), "task")
    return max(partition_sizes.values()) / N_ROWS


def test_detects_only_hot_keys(skewed):
    assert sorted(find_hot_keys(skewed, ["key"]).values()) == pytest.approx(
        [10_000] * 2, rel=0.3
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(skewed, even_keys, how):
    result_df = lookup_join(skewed, even_keys, ["key"], how)
    assert result_df.columns[:4] == skewed.columns
    assert to_multiset(result_df) == to_multiset(
        skewed.join(even_keys, "key", how), *result_df.columns
    )


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_lookup_join_where_matches_only_rows_meeting_condition(
    skewed, even_keys, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    condition = F.nullif(F.col("amount") % 3, F.lit(0)) == 1
    expected_df = skewed.join(even_keys, "key", "left").withColumn(
        "found", F.when(condition, F.col("found"))
    )
    result_df = lookup_join_where(skewed, condition, even_keys, ["key"])
    assert to_multiset(result_df) == to_multiset(expected_df, *skewed.columns, "found")


def test_lookup_join_spreads_exact_duplicates_across_partitions(skewed, even_keys):
    duplicates_df = skewed.select("key")
    assert largest_partition_share(duplicates_df.join(even_keys, "key", "left")) > 0.33
    assert largest_partition_share(lookup_join(duplicates_df, even_keys, ["key"])) < 0.1


def test_small_input_prefilters_large_lookup_table_before_shuffle(spark):
    large_df = (
        spark.range(5_000_000).groupBy((F.col("id") % 4_000_000).alias("key")).count()
    )
    result_df = lookup_join(spark.range(-1, 2).toDF("key"), large_df, ["key"])
    assert to_multiset(result_df) == {(-1, None): 1, (0, 2): 1, (1, 2): 1}
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


@pytest.mark.parametrize("least_known", [0, 1])
def test_missing_keys_matches_anti_join(skewed, even_keys, least_known):
    known_df = even_keys.filter(F.col("key") >= least_known)
    expected_df = (
        skewed.select("key").dropna().distinct().join(known_df, "key", "left_anti")
    )
    assert to_multiset(missing_keys(skewed, known_df, ["key"])) == to_multiset(
        expected_df
    )


def test_topic_audit_spreads_message_ids_across_partitions(spark, tables, as_if_large):
    messages = [{"message_id": n, "published_at": CLOCK} for n in range(N_ROWS)]
    findings_df = delivery_topic_audit(
        spark, tables(topic_messages=messages, send_log=[])
    )
    assert to_multiset(findings_df, "finding") == {("unlogged",): N_ROWS}
    assert largest_partition_share(findings_df) < 0.2


def test_running_aggregates_match_window_functions(skewed):
    order_cols = ["at", "id"]
    window = Window.partitionBy("key").orderBy(*order_cols)
    sparse_col = F.when(F.col("amount") < 2, -F.col("id"))
    for result_df, expected_expr in [
        (running_count(skewed, ["key"], order_cols, "x"), F.row_number()),
        (
            running_sum(skewed, ["key"], order_cols, F.col("amount"), "x"),
            F.sum("amount"),
        ),
        (running_min(skewed, ["key"], order_cols, sparse_col, "x"), F.min(sparse_col)),
    ]:
        assert to_multiset(result_df) == to_multiset(
            skewed.withColumn("x", expected_expr.over(window))
        )


def test_running_count_splits_hot_key_across_partitions(skewed):
    assert (
        largest_partition_share(running_count(skewed, ["key"], ["at", "id"], "x")) < 0.1
    )


def test_running_count_is_correct_with_many_shuffle_partitions(skewed, configure):
    configure(
        {"spark.sql.adaptive.enabled": "true", "spark.sql.shuffle.partitions": 4_000}
    )
    numbered_df = running_count(skewed, ["key"], ["id"], "x").filter("key = 0")
    assert to_multiset(numbered_df, "id", "x") == {
        (3 * n, n + 1): 1 for n in range(N_ROWS // 3)
    }


@pytest.mark.parametrize(("n_row_groups", "is_shuffled"), [(1, True), (300, False)])
def test_only_unsplittable_file_is_repartitioned(
    spark, tmp_path, n_row_groups, is_shuffled
):
    path = tmp_path / "a file.parquet"
    pq.write_table(
        pa.table({"id": range(600_000)}), path, row_group_size=600_000 // n_row_groups
    )
    df = spark.read.parquet(str(path))
    has_idle_cores = spark.sparkContext.defaultParallelism >= 4
    assert (repartition_single_file(df) is not df) == (is_shuffled and has_idle_cores)


def test_medians_are_exact(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        n: [rng.randrange(-50, 50) for _ in range(n)] for n in (1, 2, 3, 4, 31, 500)
    }
    groups |= {
        -1: [7] * 200 + [900],
        -2: [9, 10],
        -3: [-1000, 1000],
        -4: list(range(10)) * 30,
    }
    rows = [{"g": g, "v": v} for g, values in groups.items() for v in [*values, None]]
    df = spark.createDataFrame(pa.Table.from_pylist([*rows, {"g": 0, "v": None}]))
    expected = [
        {"g": g, "median": statistics.median(values)} for g, values in groups.items()
    ]
    assert to_multiset(exact_medians(df, "g", "v", bin_width=10)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("finish_edges", [0, 100, 10_000])
def test_connected_components_handles_chains_stars_and_pairs(
    spark, as_if_large, finish_edges
):
    nodes = random.Random(3).sample(range(-1000, 1000), 900)
    chain = nodes[:400]
    star = nodes[400:800]
    paired = nodes[800:]
    pairs = list(zip(paired[::2], paired[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
    )

    components = defaultdict(list)
    for row in to_records(connected_components(edges_df, finish_edges)):
        components[row["component"]].append(row["node"])
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_skew_aware_sampling_matches_window_sampling(spark, sample_data, configure):
    data_dir = str(sample_data / "sf0.01")
    windowed_df = sample_dead_letters(spark, data_dir, per_type=60)
    expected = to_multiset(windowed_df)
    configure(
        {"spark.sql.optimizer.windowGroupLimitThreshold": 10, HOT_KEY_ROWS_CONF: 20}
    )
    skew_aware_df = sample_dead_letters(spark, data_dir, per_type=60)
    assert skew_aware_df.dtypes == windowed_df.dtypes
    assert expected and to_multiset(skew_aware_df) == expected
