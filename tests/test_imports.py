"""Tests for importing hand-written exchange files. All cards, decks and malformed contents are synthetic."""

import json
import os

import pytest

from deckloom.cli import discover_jobs, main
from deckloom.sources import json_files
from tests.helpers import assert_same_rows, rows_of


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            content if isinstance(content, str) else json.dumps(content, indent=2),
            "utf-8",
        )
    return str(directory)


def test_write_objects_limits_items_per_file(spark, tmp_path):
    rows = [(f'key "{i}"', None if i % 2 else "[1]") for i in range(7)]
    entries_df = spark.createDataFrame(rows, "key string, json string")
    json_files.write_objects(
        entries_df.coalesce(1), str(tmp_path / "maps"), items_per_file=3
    )
    objects = [
        json.loads(path.read_text()) for path in (tmp_path / "maps").glob("part-*")
    ]
    assert sorted(map(len, objects)) == [1, 3, 3]
    written = [
        {"key": key, "json": value and json.dumps(value)}
        for obj in objects
        for key, value in obj.items()
    ]
    assert_same_rows(written, entries_df)


def test_every_job_prints_help(capsys):
    for name in ["--help", *discover_jobs()]:
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0 and "usage: deckloom" in capsys.readouterr().out
