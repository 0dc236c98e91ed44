"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json
import shutil

import pytest

from rollbook.catalog import QUERIES
from rollbook.cli import main
from rollbook.streaming.latest import LatestDays


def test_query_command_parses_typed_parameters_and_writes_output(
    spark, messy_dir, tmp_path
):
    command = ["query", "attendance_audit_sample", "--data", messy_dir, "--set"]
    assert main([*command, "per_stratum=2", "--output", str(tmp_path / "sample")]) == 0
    assert {
        row.draw_order for row in spark.read.parquet(f"{tmp_path}/sample").collect()
    } == {1, 2}
    with pytest.raises(SystemExit, match="no parameter 'size'"):
        main([*command, "size=2"])


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
