"""Test formatting and parsing of values, row images and JSON documents."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rowtrail.functions import images
from rowtrail.functions.documents import is_json_object, extract_json_string_or_integer
from rowtrail.functions.measures import parity_counts, annual_compensation
from rowtrail.functions.times import floor_time
from rowtrail.functions.values import parse_value, format_value
from rowtrail.operators.changes import from_json_log, to_json_log
from rowtrail.plans.changes.loading import export_insert_statements
from rowtrail.sources.tables import DOUBLE, LONG, MONEY, ORDERS, TEXT, TIME
from tests.support import to_multiset, read_rows

LONGS = st.integers(-(2**63), 2**63 - 1)
AMOUNTS = st.integers(-(10**18) + 1, 10**18 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)
COMMENTS = st.lists(
    st.text() | st.sampled_from([", amount=", ", comment_text=", "\n", ","])
).map("".join)
ORDER_ROWS = st.lists(
    st.tuples(
        LONGS,
        *(
            st.none() | strategy
            for strategy in (LONGS, st.datetimes(), COMMENTS, AMOUNTS)
        ),
    ),
    min_size=10,
)


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame(
        [(value,) for value in values], f"x {data_type.simpleString()}"
    )
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def test_formats_amounts_as_plain_decimals(spark):
    expected = ["150", "100", "12.5", ".5", "-.5", ".05", "0", "-10"]
    assert (
        evaluate(spark, map(Decimal, expected), MONEY, lambda x: format_value(x, MONEY))
        == expected
    )


# The unparseable inputs are synthetic.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            LONG,
            {"007": 7, "-0": 0, str(-(2**63)): -(2**63)},
            ["+7", " 7", "7\n", "7.0", "٧", str(2**63)],
        ),
        (
            MONEY,
            {
                "-.5": Decimal("-.5"),
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
            },
            ["1e3", ".", "9" * 17],
        ),
        (
            TIME,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            ["2025-03", "2025-03-09", "2025-02-30 00:00:00"],
        ),
    ],
)
def test_parse_value_accepts_only_strict_formats(
    spark, data_type, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([*unreadable, "", None])}
    assert evaluate(spark, expected, TEXT, lambda x: parse_value(x, data_type)) == list(
        expected.values()
    )


def test_floor_time_rounds_down_regardless_of_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 30, 0, 1),
    ]
    hours = evaluate(spark, timestamps, TIME, lambda _: floor_time("x", 3600))
    assert hours == [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(ORDER_ROWS)
def test_text_image_round_trip_loses_only_fractional_seconds_and_empty_strings(
    spark, rows
):
    encoded_df = spark.createDataFrame(rows, ORDERS.schema).select(
        "order_id", images.format_row_image(ORDERS).alias("image")
    )
    expected = [
        (*row[:2], row[2] and row[2].replace(microsecond=0), row[3] or None, row[4])
        for row in rows
    ]
    split_df = encoded_df.withColumn("texts", images.split_by_layout("image", ORDERS))
    assert to_multiset(
        split_df.select("order_id", *images.parse_image_fields("texts", ORDERS))
    ) == to_multiset(expected)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(ORDER_ROWS)
def test_json_image_round_trip_is_lossless(spark, rows):
    metadata_exprs = (
        "order_id AS change_id",
        "order_date AS change_time",
        "comment_text AS user_name",
        "'U' AS op",
    )
    changes_df = spark.createDataFrame(rows, ORDERS.schema).selectExpr(
        *metadata_exprs, "struct(*) AS before", "struct(*) AS after"
    )
    log_df = to_json_log(changes_df, ORDERS)
    decoded_df = from_json_log(
        spark.createDataFrame(log_df.collect(), log_df.schema), ORDERS
    )
    assert to_multiset(decoded_df.select("after.*")) == to_multiset(rows)


def test_exported_statements_recreate_the_table(spark, awkward_dir, output_dir):
    export_insert_statements(spark, awkward_dir, output_dir=output_dir)
    columns_ddl = "order_id INT8, customer_id INT8, order_date TIMESTAMP, comment_text TEXT, amount DECIMAL(18, 2)"
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE shop_orders ({columns_ddl})")
        for path in Path(output_dir).rglob("part-*.txt"):
            conn.execute(path.read_bytes().decode())
        recreated_rows = conn.sql("FROM shop_orders").fetchall()
    orders = read_rows(awkward_dir, ORDERS)
    for order in orders:
        order["order_date"] = order["order_date"] and order["order_date"].replace(
            microsecond=0
        )
    assert to_multiset(recreated_rows) == to_multiset(orders)


def test_only_strict_json_objects_are_valid(spark):
    # The malformed documents are synthetic.
    valid = [
        "{}",
        '{"a": [1, {"b": "\'"}], "a": 2}',
        '{"a": "' + "x\\n" * 50_000 + '"}',
    ]
    invalid = [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": "\\x"}',
        '{"a": "\\\'"}',
        "{a: 1}",
        '{"a": 1} // note',
        "{}] [{}",
        None,
    ]
    assert evaluate(spark, valid + invalid, TEXT, is_json_object) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_json_extraction_handles_large_integers_and_duplicate_keys(spark):
    cases = {
        "9" * 50: "9" * 50,
        '"1.5"': "1.5",
        "1.0": None,
        '{"a": 1, "a": 2}': None,
        '"x", "k": "x"': "x",
    }
    documents = [f'{{"k": {fragment}}}' for fragment in cases]
    assert evaluate(
        spark, documents, TEXT, lambda x: extract_json_string_or_integer(x, "k")
    ) == list(cases.values())


def test_annual_compensation_is_null_for_invalid_salaries(spark):
    actual = evaluate(
        spark,
        [50_000.0, 0.0, -1.0, float("nan"), None],
        DOUBLE,
        lambda x: annual_compensation(x, lit(10)),
    )
    assert actual == [pytest.approx(660_000), 0, None, None, None]


@pytest.mark.parametrize(
    ("values", "verdict"),
    [
        ([2.0, 4.0, 1.0], "TRUE"),
        ([2.5, -3.0, 2.0], "FALSE"),
        ([1.0, 2.0, None], "EQUAL"),
        ([], "EQUAL"),
    ],
)
def test_parity_counts_reports_whether_evens_outnumber_odds(spark, values, verdict):
    assert evaluate(spark, values, DOUBLE, lambda x: parity_counts(x)[-1]) == [verdict]
