import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reknock.schemas import SchemaError
from reknock.sources.files import Location
from reknock.sources.inputs import InputRewrittenError, InputSnapshot
from reknock.sources.table import ConcurrentChangeError, Table, UnfinishedJobError
from tests.compare import to_multiset

SCHEMA = "k bigint, v string"


@pytest.fixture
def rows(spark):
    def make_df(value: str, *keys: int | None):
        key_col = F.explode(F.lit(list(keys)).cast("array<bigint>")).alias("k")
        return spark.range(1, numPartitions=1).select(key_col, F.lit(value).alias("v"))

    return make_df


@pytest.fixture
def table(tmp_path, rows, reopened):
    seed_path = str(tmp_path / "seed")
    rows("seed", 1, 1, 2, None).write.parquet(seed_path)
    return reopened()


@pytest.fixture
def reopened(spark, tmp_path):
    def open_table(expires: bool = False) -> Table:
        schema = StructType.fromDDL(SCHEMA)
        seed = InputSnapshot(spark, str(tmp_path / "seed"), schema, expires)
        return Table(spark, str(tmp_path / "table"), schema, seed=seed)

    return open_table


def test_appends_accumulate_until_next_replace(table, rows):
    table.append(rows("added", 1, 3), "a")
    seed_counts = {(1, "seed"): 2, (2, "seed"): 1, (None, "seed"): 1}
    assert to_multiset(table.read()) == seed_counts | {(1, "added"): 1, (3, "added"): 1}
    assert to_multiset(table.read(without=("a",))) == seed_counts
    table.replace(rows("anew", 1))
    assert to_multiset(table.read()) == {(1, "anew"): 1}


def test_unknown_commit_kind_raises_instead_of_being_skipped(table):
    (table.location / "00000001-patch-a.json").write_text_once("{}")
    with pytest.raises(ValueError, match="unknown kind"):
        table.read()


def test_new_input_files_are_ingested_once(table, reopened, rows, tmp_path):
    snapshot_df = table.read()
    rows("late", 2, 7).withColumn("extra", F.lit(1)).write.parquet(
        f"{tmp_path}/seed", "append"
    )
    table.replace(snapshot_df.withColumn("v", F.lit("seen")))
    for _ in range(2):
        reopened_table = reopened()
        assert to_multiset(reopened_table.read(row_id="id"), "v") == {
            ("seen",): 4,
            ("late",): 2,
        }
        reopened_table.replace(reopened_table.read())


def test_overwritten_input_raises_unless_its_files_expire(
    table, reopened, rows, tmp_path
):
    table.replace(table.read())
    rows("other", 9).write.parquet(f"{tmp_path}/seed", "overwrite")
    with pytest.raises(InputRewrittenError):
        reopened().read()
    assert to_multiset(reopened(expires=True).read(), "v") == {
        ("seed",): 4,
        ("other",): 1,
    }


def test_commits_do_not_rename_directories(table, rows, monkeypatch):
    original_rename = Location._rename

    def rename_files_only(source, target):
        assert source.is_file()
        original_rename(source, target)

    monkeypatch.setattr(Location, "_rename", rename_files_only)
    table.append(rows("x", 5), "a")
    assert table.draft_without(table.read(), F.col("k") == 1, "b").count() == 2
    table.adopt("b")
    assert to_multiset(table.read(), "k") == {(2,): 1, (5,): 1, (None,): 1}


def test_append_is_idempotent_per_label(table, rows):
    assert table.append(rows("x", 5, 6), "batch-1") == 2
    assert table.append(rows("y", 7), "batch-1") == 2
    assert table.read().count() == 6
    assert table.read(before="batch-1").count() == 4


def test_previous_snapshot_is_readable_after_replace(table, rows):
    table.replace(rows("old", 1))
    previous_df = table.read()
    table.replace(previous_df.withColumn("v", F.lit("new")))
    assert to_multiset(previous_df) == {(1, "old"): 1}
    assert to_multiset(table.read()) == {(1, "new"): 1}


def test_failed_write_raises_and_leaves_no_files(table, rows):
    with pytest.raises(PySparkException, match="disk full"):
        table.append(
            rows("x", 5).withColumn("v", F.raise_error("disk full").cast("string")), "a"
        )
    assert table.read().count() == 4
    assert table.location.names() == []


def test_orphan_files_from_killed_write_are_ignored(table, rows):
    rows("half", 9).write.parquet(f"{table.location}/rows-0123")
    table.append(rows("x", 5), "a")
    assert to_multiset(table.read(), "v") == {("seed",): 4, ("x",): 1}


def test_extra_columns_appear_in_commit_output_but_not_in_table(table, rows):
    output = table.replace(rows("x", 1).withColumn("_why", F.lit("because")))
    assert to_multiset(output.read()) == {(1, "x", "because"): 1}
    assert to_multiset(table.read()) == {(1, "x"): 1}


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(SchemaError, match="column k is int, not bigint"):
        table.append(rows("x", 1).withColumn("k", F.lit(1)), "a")


def test_claim_blocks_other_writers_until_commit(table, rows):
    table.claim("mine")
    with pytest.raises(UnfinishedJobError, match="mine"):
        table.append(rows("x", 5), "yours")
    table.replace(rows("x", 1), "mine")
    assert table.append(rows("x", 5), "yours") == 1


def test_stale_replace_raises_instead_of_losing_concurrent_append(spark, table, rows):
    stale_df = table.read()
    Table(spark, table.location.path).append(rows("theirs", 5), "other-job")
    with pytest.raises(ConcurrentChangeError, match="other-job"):
        table.replace(stale_df)
    assert table.replace(table.read()).summary["n_rows"] == 5


def test_row_ids_distinguish_duplicates_and_are_stable(table, rows):
    table.append(rows("seed", 1), "a")
    first_df, second_df = (table.read(row_id="id").select("id.*") for _ in range(2))
    assert len(to_multiset(first_df)) == 5
    assert to_multiset(first_df) == to_multiset(second_df)


def test_rejects_label_with_path_traversal(table, rows):
    with pytest.raises(ValueError, match="only letters"):
        table.append(rows("x", 5), "../elsewhere")


def test_reading_missing_table_raises_until_created(reopened):
    table = reopened()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read_or_empty().columns == ["k", "v"]
    table.create()
    table.create()
    assert table.read().isEmpty()
    assert len(table.changes()) == 1
