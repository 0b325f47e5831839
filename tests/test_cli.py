"""Tests for the command-line interface."""

import json
from datetime import datetime, timedelta

import pytest

from rowtrail import cli
from rowtrail.sources.tables import AUDIT_LOG, LINE_ITEMS, STUDENTS
from tests.support import at, to_multiset


def test_parses_option_types_and_keeps_job_defaults_for_omitted_options():
    options = ["--offset", "1.5", "--now", "2025-01-02 03:04", "--output-dir", "out"]
    parsed = cli.build_parser().parse_args(["restore_by_offset", "in", *options])
    assert (parsed.offset, parsed.now) == (
        timedelta(seconds=1.5),
        datetime(2025, 1, 2, 3, 4),
    )
    assert "at" not in parsed


def test_rejects_malformed_timestamp(capsys):
    with pytest.raises(SystemExit):
        cli.main(["rollback_tables", "in", "--at", "yesterday"])
    assert "--at" in capsys.readouterr().err


def test_writes_result_to_result_dir(spark, exports, output_dir):
    data_dir = exports(
        {AUDIT_LOG: [(n, "PRICES", "1", None, "U", at(n)) for n in range(3)]}
    )
    options = [
        "--start",
        str(at(1)),
        "--tables",
        "PRICES",
        "TAXES",
        "--result-dir",
        output_dir,
    ]
    cli.main(["change_report", data_dir, *options])
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        [("PRICES", 0, 2, 0), ("TAXES", 0, 0, 0)]
    )


def test_reads_requests_from_json_file(spark, exports, tmp_path, capsys):
    changes_path = tmp_path / "changes.json"
    changes_path.write_text(
        json.dumps([{"query_type": "update", "id": 4, "val": 12.75}])
    )
    options = ["--changes", str(changes_path), "--output-dir", str(tmp_path / "output")]
    cli.main(["keyed_table_changes", exports({LINE_ITEMS: [(4, 1.0)]}), *options])
    assert "12.75" in capsys.readouterr().out


def test_custom_extract_does_not_inherit_default_extract_options(
    spark, exports, output_dir
):
    options = [
        "--select-columns",
        "group_id, count(*) n",
        "--tables",
        "students",
        "--group-by",
        "group_id",
    ]
    cli.main(
        [
            "spec_select",
            exports({STUDENTS: [(1, "a", 7), (2, "b", 7)]}),
            *options,
            "--result-dir",
            output_dir,
        ]
    )
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset([(7, 2)])


def test_invalid_directories_fail_fast_with_error_message(spark, tmp_path, capsys):
    for options, message in (
        ([], "No table audit_log"),
        (["--result-dir", str(tmp_path)], "exists already"),
    ):
        with pytest.raises(SystemExit):
            cli.main(["change_report", str(tmp_path), "--start", "now", *options])
        assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "lacking"),
    [
        ("rollback_tables", "--at"),
        ("rollback_by_offset", "--offset-ms"),
        ("restore_by_offset", "a time or an offset"),
        ("apply_order_changes", "--last-audit-id"),
        ("run_request_script", "--requests"),
    ],
)
def test_missing_required_option_exits_without_writing(
    spark, sample_dir, tmp_path, capsys, job, lacking
):
    with pytest.raises(SystemExit):
        cli.main([job, sample_dir, "--output-dir", str(tmp_path)])
    assert lacking in capsys.readouterr().err.splitlines()[-1]
    assert not list(tmp_path.iterdir())


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["apply_shop_changes", "in"])
    assert "required: --output-dir" in capsys.readouterr().err
