"""Star schema for the dashboard: a sales fact table with date, customer, country and SCD Type 2 product dimensions.

Dimension keys are derived deterministically from natural keys, so reruns are idempotent. Missing values map to
dedicated unknown-member rows, so every fact joins to exactly one row in each dimension.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    dayofmonth,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    to_date,
    trunc,
    unix_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tillwise import files
from tillwise.operators.cleaning import sum_total_spend
from tillwise.operators.joins import join_dimension_with_rescan
from tillwise.operators.products import build_description_history
from tillwise.operators.segments import join_segment_labels
from tillwise.operators.timeseries import with_calendar_features, flag_holidays
from tillwise.runtime import (
    map_concurrently,
    materialize,
    materialize_as_table,
    run_concurrently,
)
from tillwise.schemas import ANONYMOUS_CUSTOMER_ID, NO_SEGMENT, cast_to_schema
from tillwise.sources import lake

log = logging.getLogger(__name__)

DIMENSION_SCHEMAS = {
    "product": "product_key bigint, stock_code string, product_version int, description string, valid_from date, "
    "valid_to date",
    "customer": "customer_key bigint, customer_id bigint, segment int",
    "country": "country_key bigint, country string",
    "date": "date_key int, day date, day_name string, dayofweek int, month int, year int, is_holiday int",
}
FACT_SCHEMA = (
    "invoice_no string, invoice_ts timestamp_ntz, quantity bigint, unit_price decimal(18,3), "
    "total_spend decimal(28,3), product_key bigint, customer_key bigint, country_key bigint, date_key int, "
    "sale_month date"
)


@dataclass(frozen=True)
class StarSchema:
    """Tables stored under ``root``: one ``dim_<name>`` per dimension, and ``fact_sales`` partitioned by month."""

    spark: SparkSession
    root: str

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table. ``name`` must be a key of ``DIMENSION_SCHEMAS``."""
        return self.spark.read.schema(DIMENSION_SCHEMAS[name]).parquet(
            f"{self.root}/dim_{name}"
        )

    def facts(self, month: date | None = None) -> DataFrame:
        """Read the fact table, optionally pruned to the partition for ``month`` (the first day of the month)."""
        facts = self.spark.read.schema(FACT_SCHEMA).parquet(f"{self.root}/fact_sales")
        return facts if month is None else facts.filter(col("sale_month") == month)

    def sales(self, month: date | None = None) -> DataFrame:
        """Return ``facts`` joined to all dimensions."""
        facts = self.facts(month)
        dimensions = {name: self.dimension(name) for name in DIMENSION_SCHEMAS}
        sales = facts
        # Join the large dimensions first, starting with the narrower one, to keep rows small if a shuffle is needed.
        for name in ("customer", "product", "country", "date"):
            sales = join_dimension_with_rescan(
                sales, dimensions[name], f"{name}_key", uses=facts
            )
        return sales.select(
            *facts.columns,
            *[
                column
                for dimension in dimensions.values()
                for column in dimension.columns[1:]
            ],
        )

    def validate(self, lines: DataFrame, weight: str | None = None) -> None:
        """Fail unless keys are unique, every fact has its dimensions, and rows and spend equal those of ``lines``.

        The lines may be summed up already; ``weight`` then names the column that counts them.
        """

        def compute_totals(df: DataFrame, weight: str | None = None) -> tuple:
            row_count = zeroifnull(F.sum(weight)) if weight else F.count("*")
            return tuple(df.agg(row_count, F.sum("total_spend")).first())

        errors, actual, expected = run_concurrently(
            self.spark,
            self._faulty_keys,
            lambda: compute_totals(self.facts()),
            lambda: compute_totals(lines, weight),
        )
        if actual != expected:
            errors.append(f"rows and spend are {actual} instead of {expected}")
        if errors:
            raise ValueError(
                f"the tables in {self.root} are inconsistent: {'; '.join(errors)}"
            )
        log.info("%s holds %d facts with a spend of %s", self.root, *actual)

    def _faulty_keys(self) -> list[str]:
        """Return an error message for each dimension with duplicate or missing keys, using one fact table scan."""
        dimension_names = list(DIMENSION_SCHEMAS)
        foreign_keys = posexplode(
            array(*[f"{name}_key" for name in dimension_names])
        ).alias("dimension", "key")
        all_keys = self.facts().select(foreign_keys, lit(0).alias("rows"))
        for index, name in enumerate(dimension_names):
            all_keys = all_keys.union(
                self.dimension(name).select(lit(index), f"{name}_key", lit(1))
            )
        invalid_keys = (
            all_keys.groupBy("dimension", "key")
            .agg(F.sum("rows").alias("rows"))
            .filter(col("rows") != 1)
        )
        invalid_counts = sorted(invalid_keys.groupBy("dimension").count().collect())
        return [
            f"{count} {dimension_names[index]} keys are missing or repeated"
            for index, count in invalid_counts
        ]


def run_star_schema(
    lines: DataFrame, labels: DataFrame, holidays: DataFrame, output_path: str
) -> StarSchema:
    """Build, overwrite and validate the star schema from conformed invoice lines that include ``load_date``.

    Each line references the product version in effect on its load date.
    """
    spark = lines.sparkSession
    invoice_date = to_date("invoice_ts")
    product_history, summary = run_concurrently(
        spark,
        lambda: materialize(
            build_description_history(lines).withColumnRenamed(
                "version", "product_version"
            )
        ),
        lambda: materialize_as_table(_summary(lines)),
    )
    unknown_product = spark.range(1).select(
        lit(None).cast("string").alias("stock_code")
    )
    segment = coalesce(
        when(col("customer_id") != ANONYMOUS_CUSTOMER_ID, col("segment")),
        lit(NO_SEGMENT),
    )
    date_range = summary.agg(
        coalesce(sequence(F.min("first_day"), F.max("last_day")), array()).alias("days")
    )
    date_spine = flag_holidays(
        date_range.select(explode(array_append("days", None)).alias("day")), holidays
    )
    dimensions = {
        "product": product_history.unionByName(
            unknown_product, allowMissingColumns=True
        ),
        "customer": join_segment_labels(
            summary.select("customer_id").distinct(), labels, "left"
        ).withColumn("segment", segment),
        "country": summary.select("country").distinct(),
        "date": with_calendar_features(date_spine).withColumn(
            "is_holiday", when(isnotnull("day"), col("is_holiday"))
        ),
    }

    def write_dimension(name: str) -> None:
        dimension = dimensions[name].withColumn(
            f"{name}_key", _build_dimension_keys()[f"{name}_key"]
        )
        lake.stage_parquet(
            cast_to_schema(dimension, DIMENSION_SCHEMAS[name]),
            f"{output_path}/dim_{name}",
        )

    def write_facts() -> None:
        enriched_lines = _with_product_version(lines, product_history).withColumns(
            {"day": invoice_date, "sale_month": trunc(invoice_date, "month")}
        )
        facts = cast_to_schema(
            enriched_lines.withColumns(_build_dimension_keys()), FACT_SCHEMA
        ).hint("rebalance", "sale_month")
        fact_path = files.check_safe_to_overwrite(spark, f"{output_path}/fact_sales")
        facts.write.option("partitionOverwriteMode", "static").parquet(
            fact_path, "overwrite", "sale_month"
        )

    run_concurrently(
        spark,
        write_facts,
        lambda: map_concurrently(spark, write_dimension, DIMENSION_SCHEMAS),
    )
    star_schema = StarSchema(spark, output_path)
    star_schema.validate(summary, weight="lines")
    return star_schema


def _summary(lines: DataFrame) -> DataFrame:
    """Aggregate by customer and country for the customer, country and date dimensions and reconciliation totals."""
    return lines.groupBy("customer_id", "country").agg(
        to_date(F.min("invoice_ts")).alias("first_day"),
        to_date(F.max("invoice_ts")).alias("last_day"),
        F.count("*").alias("lines"),
        sum_total_spend(),
    )


def _build_dimension_keys() -> dict[str, Column]:
    return {
        "product_key": xxhash64("stock_code", "product_version"),
        "customer_key": col("customer_id"),
        "country_key": xxhash64(isnull("country"), "country"),
        "date_key": zeroifnull(
            10_000 * year("day") + 100 * F.month("day") + dayofmonth("day")
        ),
    }


def _with_product_version(lines: DataFrame, product_history: DataFrame) -> DataFrame:
    """Add ``product_version`` as of each line's load date.

    The version is derived by counting changes up to that date, so the lookup only needs stock codes that changed.
    """
    load_date = col("load_date")
    later_versions = product_history.filter(col("product_version") > 1)
    change_dates = later_versions.groupBy("stock_code").agg(
        collect_list(unix_date("valid_from")).alias("changes")
    )
    change_count = zeroifnull(
        array_size(
            F.filter("changes", lambda change_date: change_date <= unix_date(load_date))
        )
    )
    version = when(isnotnull("stock_code") & load_date.isNotNull(), 1 + change_count)
    lines_with_changes = join_dimension_with_rescan(
        lines.drop("description"), change_dates, "stock_code", uses=lines
    )
    return lines_with_changes.withColumn("product_version", version).drop("changes")
