"""Shared fixtures for the SparkSession and the test data directories."""

import os

import pytest

from tests import made_up
from tillwise.operators import joins
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose bugs that treat local timestamps as instants."""
    # There is one SparkContext per process, so every suite that imports this fixture must use the same directories.
    base_dir = tmp_path_factory.getbasetemp() / "spark"
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def shuffled_facts(monkeypatch):
    """Return a list that records the input fact row count each time a lookup uses a shuffle join."""
    counts = []

    def spy_on(join):
        return lambda facts_df, *args: counts.append(facts_df.count()) or join(
            facts_df, *args
        )

    for name in ("_salted_join", "_split_join"):
        monkeypatch.setattr(joins, name, spy_on(getattr(joins, name)))
    return counts


@pytest.fixture(scope="session")
def small_shop():
    """Return the path to the provided dataset with about 5,000 invoice lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def shop():
    """Return the path to the provided dataset with about 50,000 invoice lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    """Return the path to the provided dataset with about 500,000 invoice lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    """Write synthetic tables with many nulls, duplicates, ties and extreme values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.generate_messy_tables()
    )


@pytest.fixture(scope="session")
def one_line_shop(tmp_path_factory):
    """Write synthetic tables that are empty except for a single invoice line."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("one_line"), invoice_lines=[made_up.make_invoice_line()]
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    """Write empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
