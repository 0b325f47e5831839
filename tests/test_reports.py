"""Tests for HTML report rendering and report history."""

import hashlib
from datetime import timedelta
from pathlib import Path

from rowtrail.operators.reports import FIRST_REPORT_START, render_html
from rowtrail.examples import REPORT_START
from rowtrail.plans.reports import counts
from rowtrail.sources.tables import AUDIT_LOG
from tests.support import at, to_multiset


def test_html_report_matches_checksum_and_report_ids_increment(
    spark, exports, output_dir
):
    changes = [
        ("CUSTOMERS", "U"),
        ("ORDERS", "I"),
        ("ORDER_ITEMS", "I"),
        ("ORDER_ITEMS", "I"),
    ]
    log = [
        (n, table, "1", None, op, REPORT_START) for n, (table, op) in enumerate(changes)
    ]
    entry_before_start = (
        9,
        "ORDERS",
        "1",
        None,
        "D",
        REPORT_START - timedelta(microseconds=1),
    )
    data_dir = exports({AUDIT_LOG: [*log, *log, entry_before_start]})
    counts.report_html(spark, data_dir, start=REPORT_START, output_dir=output_dir)
    (report_path,) = Path(output_dir).glob("report.html/*/report.html")
    expected_digest = "375c712caf393af3154e1b2351379e955562abd1dd135d13d213d48d501e593b"
    assert hashlib.sha256(report_path.read_bytes()).hexdigest() == expected_digest
    history_df = counts.report_html(
        spark, data_dir, start=REPORT_START, output_dir=output_dir
    ).drop("report_date")
    assert to_multiset(history_df) == to_multiset(
        [(1, report_path.read_text()), (2, report_path.read_text())]
    )


def test_render_html_escapes_table_names():
    assert "<td>&lt;b&gt;</td>" in render_html({"<b>": [0, 0, 0]}, REPORT_START)


def test_periods_are_contiguous_across_runs_and_count_boundary_entries_once(
    spark, exports, output_dir
):
    data_dir = exports(
        {AUDIT_LOG: [(n, "ORDERS", "1", None, "U", at(n)) for n in range(6)]}
    )
    for now in (at(2), at(2), at(5), at(3)):
        history_df = counts.incremental_report(
            spark, data_dir, run_times=[now], tables=["ORDERS"], output_dir=output_dir
        )
    expected = [
        (1, "ORDERS", FIRST_REPORT_START, at(2), 0, 2, 0),
        (2, "ORDERS", at(2), at(5), 0, 3, 0),
    ]
    assert to_multiset(history_df) == to_multiset(expected)


def test_open_ended_report_does_not_advance_incremental_period_start(
    spark, exports, output_dir
):
    data_dir = exports(
        {AUDIT_LOG: [(n, "ORDERS", "1", None, "U", at(n)) for n in range(6)]}
    )
    counts.report_html(
        spark,
        data_dir,
        start=at(1),
        now=at(3),
        tables=["ORDERS"],
        output_dir=output_dir,
    )
    history_df = counts.incremental_report(
        spark, data_dir, run_times=[at(9)], tables=["ORDERS"], output_dir=output_dir
    )
    assert to_multiset(history_df) == to_multiset(
        [
            (1, "ORDERS", at(1), None, 0, 5, 0),
            (2, "ORDERS", FIRST_REPORT_START, at(9), 0, 6, 0),
        ]
    )
