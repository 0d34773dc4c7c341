"""Tests for query plan properties that matter at scale but do not show in small results."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tests import made_up
from tillwise import runtime
from tillwise.functions.markup import Page
from tillwise.operators.sales import build_dashboard_rollup
from tillwise.queries import (
    catalogue,
    customers,
    demand,
    inputs,
    interpretation,
    merchandising,
    sales,
)


@pytest.fixture
def plans_of(spark, messy_shop, monkeypatch, capsys):
    """Return a function that runs a report and captures the final physical plans of its checkpoints and result."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def capture_plans(report, data_dir=messy_shop):
        result_df = report(spark, data_dir)
        result_df.collect()
        plans = []
        for df in [*checkpointed_dfs, result_df]:
            df.explain()
            plans.append(
                capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]
            )
        return plans

    return capture_plans


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        (sales.monthly_sales_growth, 1),
        (customers.customer_rfm, 1),
        (customers.customer_profile, 2),
        (
            lambda spark, data_dir: build_dashboard_rollup(
                inputs.lines(spark, data_dir)
            ),
            2,
        ),
    ],
    ids=["growth", "rfm", "profile", "dashboard"],
)
def test_report_limits_scans_and_prunes_description_column(
    plans_of, monkeypatch, report, scans
):
    monkeypatch.setattr(
        "tillwise.operators.sales.materialize_as_table", runtime.materialize
    )
    file_scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans_of(report)))
    assert len(file_scans) == scans
    assert "description" not in "".join(file_scans)


@pytest.mark.parametrize(
    ("report", "scans"),
    [(demand.weighted_moving_averages, 2), (demand.demand_features, 3)],
)
def test_overall_series_product_series_and_discount_detection_share_one_scan(
    plans_of, monkeypatch, tmp_path, report, scans
):
    monkeypatch.setattr(
        "tillwise.operators.demand.materialize_as_table", runtime.materialize
    )
    monkeypatch.setattr(
        "tillwise.operators.cleaning.materialize_as_table", runtime.materialize
    )
    lines = [
        made_up.make_invoice_line(),
        made_up.make_invoice_line("C2", "D", "Discount", -1),
    ]
    plans = plans_of(
        report,
        made_up.write_tables(tmp_path, invoice_lines=lines, segment_labels=[(1, 0)]),
    )
    file_scans = re.findall(
        r"FileScan parquet \[([^]]*(?:quantity|description)[^]]*)\]", "".join(plans)
    )
    assert len(file_scans) == scans
    assert "".join(file_scans).count("description") == 1


@pytest.mark.parametrize(
    "report",
    [
        customers.recency_density,
        interpretation.segment_feature_importance,
        merchandising.cross_sell_suggestions,
        merchandising.product_pair_affinity,
        merchandising.product_recommendations,
        demand.daily_segment_activity,
        catalogue.crawl_backlog,
    ],
)
def test_report_avoids_cross_joins_and_row_at_a_time_udfs(plans_of, report):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans_of(report))
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    assert checkpoint_dir in runtime.get_shared_dir(spark)
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize_as_table(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(cluster_session)


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 2 segments"):
        runtime.collect_bounded(spark.range(3), 2, "segments")


def test_pickled_task_helpers_run_without_the_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(lambda: Page("<b class=name>Mug").texts("name"))
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)(), 'tillwise' in sys.modules)"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.strip() == b"['Mug'] False"
