"""Tests for incremental batch upserts into persisted tables."""

import re
from datetime import timedelta
from pathlib import Path
from unittest import mock

from tests import made_up
from tests.comparing import collect_sorted_rows
from tests.made_up import NOON, make_invoice_line
from tests.stopping import stopped_at
from tillwise import files
from tillwise.plans.incremental import Catalogue, ProductDimension
from tillwise.runtime import create_literal_df
from tillwise.sources.batch_tables import KeyedTable

LATER = NOON + timedelta(days=1)


def test_upsert_keeps_latest_row_across_compactions_including_nulls(spark, tmp_path):
    schema, expected = "key string, value int", {}
    table = KeyedTable(
        spark, f"{tmp_path}/a table", schema, ["key"], buckets=1, max_layers=2
    )
    for batch_id, batch in enumerate(
        [{"a": 1, None: 2}, {"b": 3}, {"a": None}, {}, {None: 4, "c": 5}, {"c": 6}]
    ):
        table.upsert(
            create_literal_df(spark, batch.items(), schema), f"batch/{batch_id}"
        )
        expected |= batch
        assert dict(table.read().collect()) == expected
    assert len(table.superseded_paths()) == 4


def test_upsert_touches_only_affected_buckets_regardless_of_history_length(
    spark, tmp_path
):
    schema = "key int, value int"

    def open_table():
        return KeyedTable(
            spark, str(tmp_path), schema, ["key"], buckets=8, max_layers=3
        )

    def upsert_and_capture_paths(batch_id):
        with mock.patch.object(files, "_resolve", wraps=files._resolve) as resolve_spy:
            open_table().upsert(
                create_literal_df(spark, [(5, batch_id)], schema), batch_id
            )
        return [call.args[1] for call in resolve_spy.call_args_list]

    open_table().upsert(
        create_literal_df(spark, [(key, 0) for key in range(100)], schema), "first"
    )
    initial_files = set(open_table().read().inputFiles())
    paths_per_batch = [upsert_and_capture_paths(batch_id) for batch_id in range(1, 25)]
    assert len(paths_per_batch[-1]) <= 2 * len(paths_per_batch[2])
    assert [
        re.sub(r"_\w{16}/", "/", path) for path in paths_per_batch[-1] if "*" in path
    ] == [f"{tmp_path}/batch/part=*"]

    matched_df = open_table().read(matching=create_literal_df(spark, [(5,)], "key int"))
    assert collect_sorted_rows(matched_df) == [(5, 24)]
    assert len({Path(file).parent.name for file in matched_df.inputFiles()}) == 1
    assert len(matched_df.inputFiles()) <= 3
    assert len(initial_files & set(open_table().read().inputFiles())) == 7
    assert open_table().read().count() == 100


def test_product_merge_updates_most_frequent_description_atomically_and_idempotently(
    spark, tmp_path
):
    products = ProductDimension(spark, str(tmp_path))
    first_batch_rows = [
        make_invoice_line(),
        make_invoice_line(),
        make_invoice_line(description="Cup"),
        make_invoice_line(code="b", time=None, price=None),
        make_invoice_line(code=None),
    ]
    second_batch_df = made_up.table(
        spark,
        "invoice_lines",
        [make_invoice_line(code="a1", description="Cup", time=LATER)] * 2,
    )
    products.merge(made_up.table(spark, "invoice_lines", first_batch_rows), "first")
    rows_before = collect_sorted_rows(products.read())
    for failing_call in (1, 2, 3, 2):
        with stopped_at(files, "write_json", failing_call):
            products.merge(second_batch_df, "second")
        assert collect_sorted_rows(products.read()) == rows_before
    for _ in range(2):
        products.merge(second_batch_df, "second")
    assert rows_before[0] == ("A1", "Mug", 3, NOON, NOON, 3)
    assert collect_sorted_rows(products.read()) == [
        ("A1", "Cup", 5, NOON, LATER, 5),
        ("B", "Mug", 1, None, None, 0),
    ]


def test_older_fetch_never_overwrites_a_newer_one(spark, tmp_path):
    fetches = {
        "newest": (3, LATER, "<b class=name>New</b>"),
        "same instant": (2, LATER, "<b class=name>Tied</b><b class=price>2</b>"),
        "late": (9, NOON, "<b class=name>Old</b><b class=price>1</b>"),
    }
    catalogue = Catalogue(spark, str(tmp_path))
    for batch_id in [*fetches, "late"]:
        page_id, fetched_at, html = fetches[batch_id]
        catalogue.merge(
            made_up.table(
                spark, "product_pages", [(page_id, "/x-i.1.2", fetched_at, html)]
            ),
            batch_id,
        )
    assert collect_sorted_rows(catalogue.read()) == [
        ("1", "2", 3, "New", None, None, None, None, NOON, LATER, 3)
    ]
