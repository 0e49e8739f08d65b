"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from shoptrail.cli import main
from shoptrail.plans.catalog import QUERIES
from tests.support.compare import to_tuples
from tests.support.shops import event, write_shop


def test_list_prints_all_queries_and_parameters(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"{name}(" in stdout for name in QUERIES)
    assert "timeout_path_frequency(timeout)" in stdout


def test_all_queries_are_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in QUERIES if f"\n| `{name}` |" not in docs] == []


def test_query_accepts_parameters_and_writes_result(spark, tmp_path):
    data_dir = write_shop(tmp_path / "shop", shop_events=[event(0), event(4), event(9)])
    output_path = str(tmp_path / "out")
    options = ["--data", data_dir, "--output", output_path, "--set", "timeout=5"]
    main(["query", "timeout_path_frequency", *options])
    path_counts = dict(to_tuples(spark.read.parquet(output_path)))
    assert path_counts == {"[p1, shoe] -> [p1, shoe]": 1, "[p1, shoe]": 1}


def test_query_rejects_unknown_parameters_and_overwriting_input(spark, tmp_path):
    query_args = ["query", "product_funnel", "--data", f"{tmp_path}/shop"]
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        main([*query_args, "--set", "colour=red"])
    for output_path in (tmp_path, tmp_path / "shop" / "shop_events.parquet"):
        with pytest.raises(SystemExit, match="would replace the input"):
            main([*query_args, "--output", str(output_path)])


def test_ingest_rejects_output_inside_input_directory(spark, tmp_path):
    with pytest.raises(SystemExit, match="lies inside the input"):
        main(["ingest", "--input", str(tmp_path), "--output", f"{tmp_path}/events"])


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["ingest"], "view"),
        (["validate"], "missing_time"),
        (["stream", "user_product_counts"], "u1"),
    ],
)
def test_commands_process_text_log(spark, tmp_path, capsys, command, shown):
    log_path = tmp_path / "events.jsonl"
    log_path.write_text(
        '{"userId":"u1","event":"product_viewed","properties":{"product_id":"p1"}}'
    )
    main([*command, "--input", str(log_path), "--output", str(tmp_path / "out")])
    assert shown in capsys.readouterr().out
