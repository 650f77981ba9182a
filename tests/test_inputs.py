"""Tests for reading inputs from catalog tables as well as Parquet files."""

import pytest

from reknock.plans.cycle import reconcile_cycle
from reknock.plans.named import run_on_named_tables
from reknock.plans.queue_upkeep import compact_queue
from reknock.schemas import DEAD_LETTERS_SCHEMA, SchemaError
from reknock.sources.inputs import InputRewrittenError
from reknock.sources.workspace import Workspace
from reknock.streaming.feeds import stream_resolve_requests
from tests.compare import TABLES, to_multiset
from tests.faults import run_with_crashes
from tests.made_up import TRIGGER_BODY, request


@pytest.fixture
def in_catalog(spark, awkward_dir):
    for name in TABLES:
        spark.catalog.createTable(name, f"{awkward_dir}/{name}.parquet")
    yield {name: f"table:default.{name}" for name in TABLES}
    for name in TABLES:
        spark.sql(f"DROP TABLE {name}")


@pytest.mark.parametrize(
    "job", [reconcile_cycle, compact_queue, stream_resolve_requests]
)
def test_catalog_and_parquet_inputs_give_same_result(
    job, spark, awkward_dir, in_catalog
):
    assert to_multiset(job(spark, "unused", locations=in_catalog)) == to_multiset(
        job(spark, awkward_dir)
    )


def test_validates_catalog_table_schema_and_existence(spark, awkward_dir):
    spark.range(1).toDF("iden_no").createOrReplaceTempView("numbers")
    with pytest.raises(SchemaError, match="table:numbers: column iden_no is bigint"):
        reconcile_cycle(
            spark, awkward_dir, locations={"profile_index": "table:numbers"}
        )
    with pytest.raises(FileNotFoundError, match="table:absent"):
        reconcile_cycle(spark, awkward_dir, locations={"profile_index": "table:absent"})


@pytest.fixture
def named_queue(spark, tables):
    data_dir = tables(requests=[request("A", "e1", retries=4)], profile_index=[])
    spark.sql("CREATE DATABASE staging")
    spark.read.parquet(f"{data_dir}/requests.parquet").write.saveAsTable(
        "staging.queue"
    )
    yield {"requests": "table:staging.queue", "dead_letters": "table:staging.failed"}
    spark.sql("DROP DATABASE staging CASCADE")


def insert_request(spark) -> None:
    columns = "iden_no, event_id, profile_status, retry_count"
    spark.sql(
        f"INSERT INTO staging.queue ({columns}) VALUES ('B', 'e2', 'CREATION_PENDING', 0)"
    )


def test_rerun_ingests_table_inserts_but_rejects_view(
    spark, tables, named_queue, months
):
    def run_job(work_dir_suffix: str, **locations):
        return reconcile_cycle(
            spark,
            tables(),
            work_dir=f"{tables()}-{work_dir_suffix}",
            locations=locations,
        )

    run_job("table", **named_queue)
    insert_request(spark)
    assert to_multiset(run_job("table", **named_queue), "iden_no", "retry_count") == {
        ("A", 5): 1,
        ("B", 1): 1,
    }

    spark.sql("CREATE VIEW staging.seen AS SELECT * FROM staging.queue")
    run_job("view", requests="table:staging.seen")
    with pytest.raises(InputRewrittenError, match="view"):
        run_job("view", requests="table:staging.seen")


def test_named_tables_stay_consistent_after_every_crash(
    spark, tables, named_queue, work_dir, months
):
    observed_states = set()

    def record_state_and_run():
        observed_states.add(
            frozenset(
                to_multiset(spark.table("staging.queue"), "iden_no", "retry_count")
            )
        )
        return run_on_named_tables(
            TRIGGER_BODY, Workspace(spark, tables(), work_dir, named_queue)
        )

    record_state_and_run()
    insert_request(spark)
    run_with_crashes(record_state_and_run)
    record_state_and_run()

    expected = [{("A", 4)}, {("A", 5), ("B", 0)}, {("A", 5), ("B", 1)}]
    assert observed_states == set(map(frozenset, expected))
    assert spark.table("staging.failed").schema == DEAD_LETTERS_SCHEMA
    assert to_multiset(spark.table("staging.failed"), "iden_no") == {("A",): 1}
    assert len(Workspace(spark, tables(), work_dir).outbox.run_ids()) == 3
