"""Tests for raw line parsing, transaction cleaning and outlier removal."""

import csv
import itertools
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import make_invoice_line
from tillwise.functions.csv_fields import split_record
from tillwise.operators import cleaning, outliers, products, validation
from tillwise.operators.joins import BROADCAST_BYTES_CONF_KEY
from tillwise.runtime import create_literal_df
from tillwise.schemas import CSV_HEADER, SOURCE_COLUMNS
from tillwise.sources.tables import read_table

# Synthetic CSV records, most deliberately malformed, mapped to their expected reject reason (None if valid).
RECORDS = {
    "1,a,Mug,+2,1/7/2025 9:05,-0.125,30412.0,Home": None,
    ",,,,,,,": None,
    '"1","a","x","2","2024-02-29 23:59:59","999999999999999.999","999999999999999999","y"': None,
    "1,a,Mug,2": "field_count",
    "1,a,Mug,2,,,,,": "field_count",
    '1,a,"Mug,2,,,,': "field_count",
    '1,a,Mug,2,,,,"Home""': "field_count",
    "1,a,Mug,2147483648,,,,": "quantity",
    "1,a,Mug, 2,,,,": "quantity",
    "1,a,Mug,two,never,free,nobody,": "quantity",
    "1,a,Mug,2,2/29/2025 9:05,,,": "invoice_ts",
    "1,a,Mug,2,13/1/2025 9:05,,,": "invoice_ts",
    "1,a,Mug,2,1/7/2025 24:00,,,": "invoice_ts",
    "1,a,Mug,2,2025-01-07 09:05,,,": "invoice_ts",
    "1,a,Mug,2,2025-01-07 09:05:60,,,": "invoice_ts",
    "1,a,Mug,2,,1.2345,,": "unit_price",
    "1,a,Mug,2,,1234567890123456,,": "unit_price",
    '1,a,Mug,2,,"1,5",,': "unit_price",
    "1,a,Mug,2,,,30412.00,": "customer_id",
    "1,a,Mug,2,,,1234567890123456789,": "customer_id",
}


def parse(spark, *records):
    landed_df = create_literal_df(
        spark, enumerate(records), "line_no int, raw_line binary"
    )
    return validation.parse_landed_lines(landed_df).orderBy("line_no").collect()


def test_malformed_lines_report_first_reject_reason_and_keep_raw_text(spark):
    parsed = parse(spark, *[record.encode() for record in RECORDS])
    assert (
        dict(zip(RECORDS, [row.reject_reason for row in parsed], strict=True))
        == RECORDS
    )
    assert [row.text for row in parsed] == [
        reason and record for record, reason in RECORDS.items()
    ]
    assert {
        row[name] for row in parsed if row.reject_reason for name in SOURCE_COLUMNS
    } == {None}


def test_valid_line_is_decoded_and_cast_but_not_trimmed(spark):
    record = '1, a ,"Café ""€5"", £4",+2,3/9/2025 2:30,-0.125,30412.0,'.encode("cp1252")
    (row,) = parse(spark, b"", CSV_HEADER.encode(), record)
    assert row[1:9] == (
        "1",
        " a ",
        'Café "€5", £4',
        2,
        datetime(2025, 3, 9, 2, 30),
        Decimal("-0.125"),
        30412,
        None,
    )


def test_split_record_matches_python_csv_module(spark):
    records = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    split_df = create_literal_df(spark, zip(records), "record string").withColumn(
        "fields", split_record(col("record"))
    )
    for record, fields in split_df.collect():
        # An unclosed quote makes csv.reader consume the next line as part of the same record.
        expected, *remaining_rows = csv.reader([f"{record}\n", "next\n"])
        assert fields == (expected if remaining_rows else None), record


def test_long_quoted_field_is_not_truncated(spark):
    (row,) = parse(spark, b'1,a,"' + b'x"",' * 200_000 + b'",1,,,,')
    assert row.description == 'x",' * 200_000


def test_cleaning_picks_most_frequent_description_and_breaks_ties_lexicographically(
    spark,
):
    descriptions = [
        ("a", "Mug"),
        ("A", "mug"),
        ("b", None),
        ("B", None),
        ("B", "Lamp"),
        (None, "🙂"),
        (None, "￮"),
    ]
    raw_df = made_up.table(
        spark,
        "invoice_lines",
        [make_invoice_line(code=code, description=text) for code, text in descriptions],
    )
    counts_df = (
        cleaning.clean_transactions(raw_df).groupBy("stock_code", "description").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (None, "￮", 2),
        ("A", "Mug", 2),
        ("B", "No Description", 3),
    ]


def test_cleaning_is_idempotent(spark, messy_shop):
    cleaned_df = cleaning.clean_transactions(
        read_table(spark, messy_shop, "invoice_lines")
    )
    assert_same_rows(cleaning.clean_transactions(cleaned_df), cleaned_df)


def test_cleaning_output_is_unchanged_when_descriptions_exceed_broadcast_threshold(
    spark, messy_shop, configure
):
    raw_df = read_table(spark, messy_shop, "invoice_lines")
    broadcast_result_df = cleaning.clean_transactions(raw_df)
    configure(BROADCAST_BYTES_CONF_KEY, 500)
    assert_same_rows(cleaning.clean_transactions(raw_df), broadcast_result_df)


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([-4, 2, 2, 3, 4, 5, 6, 11, 12], [2, 2, 3, 4, 5, 6, 11]),
        ([5, 5, 5, 5, 500], [5, 5, 5, 5, 500]),
    ],
    ids=["values on a fence go", "no spread keeps all"],
)
def test_iqr_filter(spark, values, kept):
    assert collect_sorted_rows(
        outliers.filter_iqr(create_literal_df(spark, zip(values), "x int"), "x")
    ) == list(zip(kept))


@pytest.mark.parametrize(
    ("usual", "kept"),
    [(9, 9), (8, 9), (0, 1)],
    ids=["exactly three", "under three", "constant"],
)
def test_zscore_filter_is_exact_at_threshold(spark, usual, kept):
    prices_df = create_literal_df(
        spark, zip([Decimal("0.1")] * usual + [Decimal("0.7")]), "price decimal(18,3)"
    )
    assert outliers.filter_zscore(prices_df, "price").count() == kept


def test_adjustment_flags_can_overlap_or_all_be_false(spark):
    cases = [
        ("Mug", "2"),
        ("Discount", "2"),
        ("Discount", "0"),
        ("discount", "0"),
        ("Mug", "-2"),
    ]
    rows = [
        make_invoice_line(str(i), description=text, quantity=-1, price=price)
        for i, (text, price) in enumerate(cases)
    ]
    tagged_df = cleaning.tag_adjustments(
        made_up.lines(
            spark,
            [*rows, make_invoice_line(), make_invoice_line(quantity=-1, time=None)],
        )
    )
    assert [row[-3:] for row in collect_sorted_rows(tagged_df)] == [
        (True, False, False),
        (False, True, False),
        (False, True, True),
        (False, False, True),
        (False, False, False),
    ]


def test_reverting_to_previous_description_creates_new_version(spark):
    descriptions_by_day = {1: ["Mug"], 2: ["Cup"], 3: ["Cup"], 4: ["Mug", "Mug"]}
    rows = [
        make_invoice_line(description=text, time=f"2024-01-0{day}")
        for day, texts in descriptions_by_day.items()
        for text in texts
    ]
    history = collect_sorted_rows(
        products.build_description_history(made_up.lines(spark, rows))
    )
    assert [
        (version, text, valid_from.day, valid_to and valid_to.day)
        for _, version, text, valid_from, valid_to in history
    ] == [
        (1, "Mug", 2, 3),
        (2, "Cup", 3, 5),
        (3, "Mug", 5, None),
    ]
