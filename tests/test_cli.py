import re
from pathlib import Path

import pytest

from reknock.catalog import jobs
from reknock.cli import build_parser, main
from reknock.sources.workspace import Workspace
from tests.compare import to_multiset
from tests.made_up import TRIGGER_BODY, dead_letter, request


def test_call_command_triggers_run_with_given_policy_and_outbox(
    spark, tables, work_dir, tmp_path
):
    requests = [request("A", "e1"), request("B", "e2", retries=1)]
    data_dir = tables(requests=requests, profile_index=[])
    args = ["call", "--data-dir", data_dir, "--work-dir", work_dir, "--run-id", "march"]
    args += ["--max-retries", "1", "--location", f"outbox={tmp_path}/elsewhere"]

    main([*args, "--body", "{}"])
    assert not Path(work_dir).exists()

    main([*args, "--body", TRIGGER_BODY, "--topic", f"{tmp_path}/the topic"])
    assert spark.read.json(f"{tmp_path}/the topic").first()["event_id"] == "e1"
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/elsewhere/messages/march"), "iden_no"
    ) == {("A",): 1}
    assert to_multiset(
        Workspace(spark, data_dir, work_dir).dead_letters.read(), "iden_no"
    ) == {("B",): 1}


def test_job_accepts_job_specific_options_and_saves_result(spark, tables, tmp_path):
    data_dir = tables(dead_letters=[dead_letter("A", f"e{i}") for i in range(5)])
    result_path = str(tmp_path / "result")
    main(
        [
            "sample_dead_letters",
            "--data-dir",
            data_dir,
            "--per-type=2",
            "--save-result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).count() == 2


def test_clock_option_requires_utc_offset(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["summarize_run", "--data-dir=d", "--clock=2024-02-23T12:00"]
        )
    assert "give an offset" in capsys.readouterr().err


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (build_parser().format_help(), readme):
        assert set(jobs()) <= set(re.findall(r"\w+", text))


def test_sender_option_resolves_import_path(spark, tables, tmp_path):
    data_dir = tables(requests=[request("A", "e1")], profile_index=[])
    result_path = f"{tmp_path}/result"
    options = [
        "--data-dir",
        data_dir,
        "--sender",
        "builtins:int",
        "--save-result",
        result_path,
    ]
    main(["deliver_with_status", *options])
    assert (
        spark.read.parquet(result_path)
        .first()["error_text"]
        .startswith("invalid literal for int()")
    )
