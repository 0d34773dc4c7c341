"""Exactly-once tests: each stream is interrupted between writing and committing a batch, then restarted."""

import os
import shutil
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import NOON, DST_GAP_TIME, make_invoice_line
from tests.stopping import stopped_at
from tillwise import files
from tillwise.queries.loading_sql import PARSED_LANDED_INVOICES
from tillwise.sources import landing, tables
from tillwise.streaming.customer_rfm import CustomerRfmJob
from tillwise.streaming.daily_sales import DailySalesJob
from tillwise.streaming.ingest import LandingIngestJob
from tillwise.streaming.segment_lookup import SegmentLookupJob


def make_file_stream(spark, input_dir, table_name, *batches):
    input_dir.mkdir()
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            made_up.make_arrow_table(table_name, rows),
            input_dir / f"{batch_index}.parquet",
        )
    return tables.stream_with_schema(
        spark, str(input_dir), table_name, files_per_batch=1
    )


def run_with_interruption(job, source, commit):
    """Interrupt the job at the given commit, then restart it.

    A stream writes its ID first, followed by two JSON files per commit: a claim and a commit record.
    """
    with stopped_at(files, "write_json", 1 + 2 * commit):
        job.run(source)
    job.run(source)


def test_ingest_splits_lines_between_table_and_quarantine(spark, messy_shop, tmp_path):
    made_up.write_landing_files(messy_shop, tmp_path / "landing")
    job = LandingIngestJob(spark, f"{tmp_path}/output")
    run_with_interruption(
        job,
        landing.stream_landed_lines(spark, f"{tmp_path}/landing", files_per_batch=2),
        commit=2,
    )
    stored_df = job.lines.read().unionByName(
        job.quarantine.read().drop("text"), allowMissingColumns=True
    )
    assert_same_rows(
        stored_df, run_sql(PARSED_LANDED_INVOICES, messy_shop).drop_columns("line_no")
    )


def test_late_arriving_lines_update_totals_for_their_event_date(spark, tmp_path):
    late_refund = make_invoice_line(
        quantity=-1, price="0.1", country=None, loaded=date(2025, 1, 1)
    )
    on_time_sale = make_invoice_line(quantity=3, price="0.1", country=None)
    source = make_file_stream(
        spark,
        tmp_path / "input",
        "invoice_lines",
        [on_time_sale, make_invoice_line()],
        [late_refund],
        [make_invoice_line(price=None)],
    )
    job = DailySalesJob(spark, f"{tmp_path}/output")
    run_with_interruption(job, source, commit=2)
    assert collect_sorted_rows(job.days.read()) == [
        (NOON.date(), None, 2, 0.2, -0.1, 1),
        (NOON.date(), "Home", 1, 1, 0, 0),
    ]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = DailySalesJob(spark, f"{tmp_path}/output")
    source = make_file_stream(
        spark, tmp_path / "in", "invoice_lines", [make_invoice_line()]
    )
    job.run(source)
    restored_path = shutil.copy(
        tmp_path / "in" / "0.parquet", tmp_path / "in" / "from_archive.parquet"
    )
    os.utime(restored_path, (NOON.timestamp(), NOON.timestamp()))
    job.run(source)
    assert collect_sorted_rows(job.days.read().select("lines")) == [(2,)]


def test_replay_of_stored_but_unacknowledged_batch_is_idempotent(spark, tmp_path):
    class InterruptAfterStoreJob(DailySalesJob):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            self.acknowledge()

        def acknowledge(self):
            pass

    job = InterruptAfterStoreJob(spark, f"{tmp_path}/output")
    source = make_file_stream(
        spark,
        tmp_path / "input",
        "invoice_lines",
        [make_invoice_line()],
        [make_invoice_line()],
    )
    with stopped_at(job, "acknowledge"):
        job.run(source)
    job.run(source)
    assert collect_sorted_rows(job.days.read().select("lines", "sales")) == [(2, 2)]


def test_late_arriving_line_can_backdate_latest_invoice(spark, tmp_path):
    first_batch = [
        make_invoice_line(invoice, time=NOON + timedelta(days=day))
        for invoice, day in [("1", 2), ("2", 5), ("3", 20)]
    ]
    second_batch = [
        make_invoice_line("3"),
        make_invoice_line("3", customer=2),
        make_invoice_line(customer=0),
        make_invoice_line(customer=None),
    ]
    job = CustomerRfmJob(spark, f"{tmp_path}/output")
    run_with_interruption(
        job,
        make_file_stream(
            spark, tmp_path / "input", "invoice_lines", first_batch, second_batch
        ),
        commit=4,
    )
    assert collect_sorted_rows(job.customers.read()) == [
        (1, 3, 4, NOON + timedelta(days=5), 3),
        (2, 1, 1, NOON, None),
    ]


def test_retried_requests_are_deduplicated_regardless_of_delay(spark, tmp_path):
    known = (1, DST_GAP_TIME, 7)
    unknown = (2, DST_GAP_TIME, 8)
    anonymous = (3, DST_GAP_TIME, None)
    source = make_file_stream(
        spark,
        tmp_path / "input",
        "segment_requests",
        [known, known],
        [],
        [unknown],
        [anonymous, known],
    )
    job = SegmentLookupJob(
        spark, f"{tmp_path}/output", made_up.table(spark, "segment_labels", [(7, 4)])
    )
    run_with_interruption(job, source, commit=3)
    hour = DST_GAP_TIME.replace(minute=0)
    assert collect_sorted_rows(job.hourly_counts()) == [(hour, -1, 2), (hour, 4, 1)]


def test_retry_lookup_reads_only_matching_date_partitions(spark, tmp_path):
    batches = [[(day, NOON + timedelta(days=day), 7)] for day in range(3)]
    job = SegmentLookupJob(
        spark, f"{tmp_path}/output", made_up.table(spark, "segment_labels", [])
    )
    job.run(make_file_stream(spark, tmp_path / "input", "segment_requests", *batches))
    pruned_df = job.answers.read(
        beside=made_up.table(spark, "segment_requests", batches[0] + batches[2])
    )
    assert (
        collect_sorted_rows(pruned_df.select("request_id")),
        len(pruned_df.inputFiles()),
    ) == ([(0,), (2,)], 2)


def test_existing_tables_reject_new_stream_when_checkpoint_is_missing(spark, tmp_path):
    source = make_file_stream(
        spark, tmp_path / "input", "invoice_lines", [make_invoice_line()]
    )
    DailySalesJob(spark, f"{tmp_path}/output").run(source)
    shutil.copytree(
        tmp_path / "output",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    with pytest.raises(ValueError, match="progress .* is lost"):
        DailySalesJob(spark, f"{tmp_path}/restored").run(source)
