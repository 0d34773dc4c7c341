"""Tests for CLI argument parsing and job dispatch."""

from datetime import date, timedelta
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.comparing import assert_same_rows, run_sql
from tillwise import commands
from tillwise.cli import build_parser, main
from tillwise.operators import forecasting, interpreter
from tillwise.operators.cleaning import clean_transactions
from tillwise.queries.merchandising_sql import ASSOCIATION_RULES
from tillwise.queries.sales_sql import TOP_PRODUCTS
from tillwise.runtime import make_unique_name
from tillwise.sources import lake
from tillwise.sources.database import JDBC_URL_KEY, Database
from tillwise.sources.tables import get_table_path


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a job in the test Spark session, passing keyword arguments as CLI options."""
    monkeypatch.setattr("tillwise.cli.build_session", lambda master: spark)

    def run_job(job, *flags, **options):
        main(
            [
                job,
                *flags,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )

    return run_job


@pytest.fixture(scope="module")
def input_folders(spark, messy_shop, tmp_path_factory):
    """Write a small synthetic dataset for each job input and return their parent directory."""
    root = tmp_path_factory.mktemp("inputs")
    sales = [
        made_up.make_invoice_line(
            str(day), time=made_up.NOON + timedelta(days=day), customer=day % 7
        )
        for day in range(40)
    ]
    tables = {
        "invoice_lines": sales,
        "product_pages": [(1, "/x-i.1.2", made_up.NOON, "<b class=name>Mug")],
    }
    for name in made_up.TABLE_COLUMNS:
        (root / name).mkdir()
        pq.write_table(
            made_up.make_arrow_table(name, tables.get(name, [])),
            root / name / "rows.parquet",
        )
    lake.stage_parquet(
        clean_transactions(made_up.table(spark, "invoice_lines", sales)),
        f"{root}/clean",
    )
    made_up.write_landing_files(messy_shop, root / "landing")
    return root


def test_options_use_job_types_and_defaults():
    path_args = ["--input-path", "in", "--output-path", "out"]
    segment_args = build_parser().parse_args(
        ["segment", *path_args, "--exec-date", "2024-06-03", "--force-train"]
    )
    assert (segment_args.command, segment_args.exec_date) == (
        commands.segment,
        date(2024, 6, 3),
    )
    assert (segment_args.force_train, segment_args.quick) == (True, False)
    rules_args = build_parser().parse_args(
        ["basket-rules", *path_args, "--min-lift", "1.1"]
    )
    assert (rules_args.min_support, rules_args.min_lift) == (
        Fraction(3, 100),
        Fraction(11, 10),
    )


@pytest.mark.parametrize(
    ("job", "plan", "budget"),
    [
        ("segment --exec-date 2024-06-03", "run_segmentation", interpreter.FULL_SEARCH),
        ("study", "run_segment_study", interpreter.FULL_SEARCH),
        (
            "forecast --labels-path {0} --holidays-path {0}",
            "run_demand_forecast",
            forecasting.FULL_FORECAST_PARAMS,
        ),
        (
            "forecast --tune --labels-path {0} --holidays-path {0}",
            "run_demand_forecast",
            forecasting.FULL_SEARCH,
        ),
    ],
)
def test_jobs_default_to_full_training_budget(
    run, monkeypatch, tmp_path, job, plan, budget
):
    calls = []
    monkeypatch.setattr(commands, plan, lambda *args: calls.append(args[-1]))
    run(*job.format(tmp_path).split(), input_path=tmp_path, output_path=tmp_path)
    assert calls == [budget]


@pytest.mark.parametrize(
    "arguments",
    ["segment --input-path in", "report --name unknown --data-dir tables", ""],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())


def test_report_job_writes_named_report(spark, run, messy_shop, tmp_path):
    run("report", name="top_products", data_dir=messy_shop, output_path=tmp_path)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), run_sql(TOP_PRODUCTS, messy_shop)
    )


def test_association_rules_are_mined_from_staged_transactions(
    spark, run, messy_shop, tmp_path
):
    run(
        "clean",
        input_path=get_table_path(messy_shop, "invoice_lines"),
        output_path=tmp_path / "clean",
    )
    run("basket-rules", input_path=tmp_path / "clean", output_path=tmp_path / "rules")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rules"), run_sql(ASSOCIATION_RULES, messy_shop)
    )


def test_landing_files_round_trip_through_warehouse_database_and_extract(
    spark, run, configure, messy_shop, tmp_path
):
    configure(JDBC_URL_KEY, Database.configured_or_embedded(spark).url)
    made_up.write_landing_files(messy_shop, tmp_path / "landing")
    table = make_unique_name("sales")
    staged_path = tmp_path / "staging" / "transactions"
    run(
        "load",
        landing_folder=tmp_path / "landing",
        staging_folder=staged_path.parent,
        table=table,
    )
    run("export", input_path=staged_path, table=table, mode="replace")
    extract_path = f"{tmp_path}/extract"
    snapshots_path = f"{tmp_path}/snapshots"
    exec_date = date(2025, 1, 1)
    run("extract", table=table, landing_folder=extract_path)
    run(
        "clean",
        "--from-extract",
        input_path=extract_path,
        output_path=snapshots_path,
        exec_date=exec_date,
    )
    assert_same_rows(
        lake.read_transactions(spark, snapshots_path, exec_date), spark.table(table)
    )

    run("load-batch", "--replace", input_path=staged_path, table=table, batch="history")
    run("load-batch", input_path=staged_path, table=table, batch="today")
    assert spark.table(table).count() == 2 * spark.table(f"{table}_external").count()


@pytest.mark.parametrize(
    ("job", "inputs", "written"),
    [
        (
            "segment --quick --exec-date 2024-06-03",
            {"input_path": "clean"},
            "runs/exec_date=2024-06-03/*.json",
        ),
        (
            "study --quick --segments 2",
            {"input_path": "clean"},
            "v1/customers/*.parquet",
        ),
        (
            "forecast --quick",
            {
                "input_path": "clean",
                "labels_path": "segment_labels",
                "holidays_path": "holidays",
            },
            "v1/forecast/*.parquet",
        ),
        (
            "star-schema",
            {
                "input_path": "invoice_lines",
                "labels_path": "segment_labels",
                "holidays_path": "holidays",
            },
            "fact_sales/sale_month=2024-02-01/*.parquet",
        ),
        (
            "demand-outlook --origin 2024-01-31 --weeks 2",
            {"input_path": "clean", "holidays_path": "holidays"},
            "exec_date=2024-01-31/*.parquet",
        ),
        (
            "backfill-rfm",
            {"input_path": "invoice_lines"},
            "exec_date=2024-02-01/*.parquet",
        ),
        (
            "catalogue",
            {"pages_path": "product_pages", "shops_path": "shop_responses"},
            "records/*.json",
        ),
        (
            "merge-products --batch one",
            {"input_path": "invoice_lines"},
            "products/_commits/1.json",
        ),
        (
            "merge-catalogue --batch one",
            {"input_path": "product_pages"},
            "_commits/1.json",
        ),
        ("stream-ingest", {"landing_folder": "landing"}, "quarantine/_commits/1.json"),
        ("stream-sales", {"input_path": "invoice_lines"}, "days/_commits/1.json"),
        (
            "stream-customers",
            {"input_path": "invoice_lines"},
            "customers/_commits/1.json",
        ),
        (
            "stream-answers",
            {"input_path": "segment_requests", "labels_path": "segment_labels"},
            "answers/_commits/1.json",
        ),
    ],
)
def test_job_writes_expected_output(run, input_folders, tmp_path, job, inputs, written):
    run(
        *job.split(),
        output_path=tmp_path,
        **{option: input_folders / name for option, name in inputs.items()},
    )
    assert list(tmp_path.glob(written))
