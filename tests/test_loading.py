"""Tests for the load job and for round trips through files, warehouse tables and databases."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import make_invoice_line
from tillwise.operators.cleaning import clean_transactions
from tillwise.runtime import make_unique_name
from tillwise.schemas import CSV_HEADER
from tillwise.sources import lake, landing, warehouse
from tillwise.sources.database import Database


@pytest.fixture(scope="module")
def source(spark):
    """Return invoice lines with each edge-case string, and null, in every string column."""
    rows = [
        make_invoice_line(text, text, text, time=made_up.DST_GAP_TIME, country=text)
        for text in made_up.EDGE_CASE_STRINGS
    ]
    return made_up.table(
        spark,
        "invoice_lines",
        [*rows, make_invoice_line(*[None] * 8), make_invoice_line(customer=0)],
    ).drop("load_date")


@pytest.fixture(scope="module")
def database(spark):
    return Database.configured_or_embedded(spark)


@pytest.fixture
def table():
    return make_unique_name("test")


def test_extract_round_trips_and_overwrites_previous_extract(spark, source, tmp_path):
    landing.write_extract(source.union(source), str(tmp_path))
    landing.write_extract(source, str(tmp_path))
    assert_same_rows(landing.read_extract(spark, str(tmp_path)), source)
    assert {
        path.read_text("utf-8").partition("\n")[0] for path in tmp_path.glob("*.csv")
    } == {CSV_HEADER}


@pytest.mark.parametrize(
    "write", [landing.write_extract, lake.stage_parquet, lake.write_records]
)
def test_write_refuses_to_overwrite_unrelated_files(source, tmp_path, write):
    (tmp_path / "delivery.csv").touch()
    for target in (tmp_path, tmp_path / "delivery.csv"):
        with pytest.raises(ValueError, match="will not be replaced"):
            write(source, str(target))
    assert [path.name for path in tmp_path.iterdir()] == ["delivery.csv"]


def test_database_read_partitions_are_balanced_despite_anonymous_customer_skew(
    spark, database, table
):
    timestamps = [made_up.NOON + timedelta(minutes=i**2) for i in range(600)]
    rows = [
        make_invoice_line(time=time, customer=i * (i % 3 > 0))
        for i, time in enumerate(timestamps + [None] * 7)
    ]
    source_df = made_up.table(spark, "invoice_lines", rows)
    database.load(source_df, table, "replace")
    extracted_df = replace(database, connections=7).read(spark, table)
    assert [
        size
        for _, size in collect_sorted_rows(
            extracted_df.groupBy(spark_partition_id()).count()
        )
    ] == [7] + [100] * 6
    assert_same_rows(extracted_df, source_df)


def test_database_append_creates_the_table_and_matches_columns_by_name(
    spark, source, database, table
):
    database.load(source, table, "append")
    database.load(source.select(*reversed(source.columns)), table, "append")
    assert_same_rows(database.read(spark, table), source.union(source))


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_database_load_recovers_from_duplicate_task_commit(
    spark, database, table, monkeypatch, mode
):
    source_df = spark.range(5)
    original_writer = Database._writer
    pending_duplicates = [1]

    def write_with_duplicate(self, df, *args):
        return original_writer(
            self,
            (
                df.union(df.limit(pending_duplicates.pop()))
                if pending_duplicates and not df.isEmpty()
                else df
            ),
            *args
        )

    monkeypatch.setattr(Database, "_writer", write_with_duplicate)
    database.load(source_df, table, mode)
    assert not pending_duplicates
    assert_same_rows(database.read(spark, table), source_df)


def test_register_external_refuses_to_replace_managed_table(spark, table, tmp_path):
    spark.range(1).write.saveAsTable(table)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register_external(spark, table, str(tmp_path), "id bigint")


def test_reading_dated_snapshots_requires_execution_date(spark, source, tmp_path):
    lake.write_dated(clean_transactions(source), str(tmp_path), date(2024, 1, 1))
    with pytest.raises(ValueError, match="execution date"):
        lake.read_transactions(spark, str(tmp_path))
