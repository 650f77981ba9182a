from types import SimpleNamespace

import pytest

from reknock.plans.steps import publish_retry_messages
from reknock.session import (
    FILE_DEFAULTS,
    default_settings,
    get_shared_dir,
    run_concurrently,
)
from reknock.sources.scratch import materialize


def make_fake_cluster_session(**settings: str) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_dir(
            make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session())


def test_materialize_writes_to_shared_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file


def test_default_settings_do_not_override_session_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "1", "spark.made.up": "yes"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.made.up") == "yes"
    assert spark.conf.get("spark.made.up", None) is None


def test_job_does_not_leak_write_settings_into_session(spark, awkward_dir):
    file, *_ = publish_retry_messages(spark, awkward_dir).inputFiles()
    assert file.endswith(".zstd.parquet")
    assert [spark.conf.get(name, None) for name in FILE_DEFAULTS] == [None] * len(
        FILE_DEFAULTS
    )


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
