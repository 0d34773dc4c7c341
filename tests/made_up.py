"""Synthetic rows and tables for tests. Malformed strings and values are intentional."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import conform_lines
from tillwise.operators.profile import FEATURES
from tillwise.schemas import CSV_HEADER, TABLE_SCHEMAS

TEXT = pa.string()
TIME = pa.timestamp("us")
DATE = pa.date32()
INT = pa.int32()
BIGINT = pa.int64()
PAGE_COLUMNS = {"page_id": BIGINT, "url": TEXT, "fetched_at": TIME, "html": TEXT}
CONDITION = pa.struct({"feature": TEXT, "above": pa.float64(), "at_most": pa.float64()})
TABLE_COLUMNS = {
    "invoice_lines": {
        "invoice_no": TEXT,
        "stock_code": TEXT,
        "description": TEXT,
        "quantity": INT,
        "invoice_ts": TIME,
        "unit_price": pa.decimal128(18, 3),
        "customer_id": BIGINT,
        "country": TEXT,
        "load_date": DATE,
    },
    "landed_csv": {
        "file_name": TEXT,
        "line_no": BIGINT,
        "landed_on": DATE,
        "raw_line": pa.binary(),
    },
    "holidays": {"holiday_date": DATE, "holiday_name": TEXT, "holiday_type": TEXT},
    "product_costs": {
        "cost_id": BIGINT,
        "stock_code": TEXT,
        "valid_from": DATE,
        "unit_cost": pa.decimal128(18, 3),
    },
    "segment_labels": {"customer_id": BIGINT, "segment": INT},
    "segment_requests": {
        "request_id": BIGINT,
        "requested_at": TIME,
        "customer_id": BIGINT,
    },
    "interpreter_rules": {
        "rule_id": BIGINT,
        "model_version": INT,
        "segment": INT,
        "conditions": pa.list_(CONDITION),
    },
    "category_trees": {"tree_id": BIGINT, "fetched_at": TIME, "body": TEXT},
    "listing_pages": PAGE_COLUMNS,
    "product_pages": PAGE_COLUMNS,
    "shop_responses": {
        "fetch_id": BIGINT,
        "shop_id": TEXT,
        "fetched_at": TIME,
        "body": TEXT,
    },
}

NOON = datetime(2024, 1, 2, 12)

# This local time falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    'say "cheese", twice',
    '"',
    "back\\slash\\",
    "two\nlines\r\n",
    "\r",
    "#hash",
    "null",
    "Café €5",
    "￮ last of its plane",
    "🙂 beyond that plane",
    "long " * 8000,
)


def make_invoice_line(
    invoice="1",
    code="A1",
    description="Mug",
    quantity=1,
    time=NOON,
    price="1",
    customer=1,
    country="Home",
    loaded=None,
) -> tuple:
    """Build an ``invoice_lines`` row. ``time`` may be an ISO string; the load date defaults to the next day."""
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    loaded = loaded or (time or NOON).date() + timedelta(days=1)
    return (
        invoice,
        code,
        description,
        quantity,
        time,
        price and Decimal(price),
        customer,
        country,
        loaded,
    )


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    columns = TABLE_COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a conformed DataFrame from ``make_invoice_line`` rows."""
    return conform_lines(table(spark, "invoice_lines", rows))


def make_profiles_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build customer profiles from the given columns. IDs start at 1 and omitted features default to 0."""
    pdf = pd.DataFrame(dict.fromkeys(FEATURES, 0) | columns).astype(
        dict.fromkeys(FEATURES, float)
    )
    pdf = pdf.astype({"segment": "int32"} if "segment" in pdf else {}).assign(
        customer_id=pdf.index + 1
    )
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_files(data_dir: str, folder: Path) -> None:
    """Recreate the raw CSV files from the ``landed_csv`` table, with CRLF line endings."""
    folder.mkdir()
    for name, rows in (
        pd.read_parquet(f"{data_dir}/landed_csv.parquet")
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (folder / name).write_bytes(b"\r\n".join(rows.raw_line))


def generate_messy_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a small retail dataset with a high rate of the edge cases that the schemas allow."""
    rng = random.Random(seed)
    customer_ids = [*range(1, 46), -7, 2**63 - 1]
    requests = [
        (
            request_id,
            DST_GAP_TIME + timedelta(minutes=rng.randrange(-90, 90)),
            rng.choice([*customer_ids, None, 0, 999]),
        )
        for request_id in range(150)
    ]
    segment_labels = [
        (customer_id, rng.choice([0, 0, 0, 1, 1, 3, 12]))
        for customer_id in customer_ids[3:]
    ]
    return {
        "invoice_lines": _generate_messy_lines(rng, customer_ids),
        "landed_csv": _generate_messy_files(rng),
        "product_costs": [
            (1, "10001a", date(2024, 1, 1), Decimal("1.5")),
            (2, "10001A", DST_GAP_TIME.date(), Decimal("0.2")),
            (3, "10001a", DST_GAP_TIME.date(), Decimal("3")),
            (4, "10002", date(2020, 1, 1), Decimal("0.1")),
            (5, "10002", date(2024, 1, 1), Decimal("0")),
            (6, "10002", date(2024, 2, 1), None),
            (7, None, date(2020, 1, 1), Decimal("1")),
        ],
        "holidays": [
            (day, None, None)
            for day in (date(2024, 1, 1), date(2024, 1, 1), DST_GAP_TIME.date())
        ],
        "segment_labels": [*segment_labels, (1, 7), (0, 1), (998, 2)],
        "segment_requests": requests + rng.sample(requests, 30),
        "interpreter_rules": _generate_messy_rules(rng),
        "category_trees": [
            (tree_id, NOON, body)
            for tree_id, body in enumerate(_CATEGORY_TREE_RESPONSES)
        ],
        "shop_responses": [
            (fetch_id, "7", NOON, body) for fetch_id, body in enumerate(_SHOP_RESPONSES)
        ],
    }


def _generate_messy_lines(rng: random.Random, customer_ids: list[int]) -> list[tuple]:
    products = {f"{i}{'a' * (i % 2)}": f"Item {i // 2}" for i in range(10_000, 10_050)}
    products |= {f"2é{i}": text for i, text in enumerate(EDGE_CASE_STRINGS)}
    products |= {
        "POST": "Postage",
        "m": "Manual",
        "D": "Discount",
        "D2": "Discount",
        "": None,
        " all": "discount",
    }
    rows = []
    for i in range(420):
        invoice_no = rng.choice(["", "", "", "", "", "C", "c", "AC"]) + str(i % 400)
        customer_id = rng.choice(
            [None, 0, 5, 5, rng.choice(customer_ids[:12]), rng.choice(customer_ids)]
        )
        invoice_ts = DST_GAP_TIME + timedelta(
            days=rng.randrange(-20, 20) * rng.choice([1, 11]), hours=rng.randrange(23)
        )
        for code in rng.choices(
            list(products),
            [1 / rank for rank in range(3, len(products) + 3)],
            k=i % 9 + 1,
        ):
            row = make_invoice_line(
                invoice_no,
                rng.choice([code, code.upper()]),
                rng.choice([products[code]] * 5 + [None, "damaged"]),
                rng.choice([1, 1, 2, 2, 3, 4, 6, 6, 12, 0, -1, -2, 13, 60_000]),
                invoice_ts + timedelta(hours=rng.choice([0] * 12 + [1, 23, 24 * 35])),
                rng.choice(
                    [
                        "0",
                        "0.001",
                        "0.125",
                        "0.125",
                        "2.505",
                        "2.505",
                        "3.33",
                        "7.995",
                        "-1.5",
                        "95",
                    ]
                ),
                rng.choice([customer_id] * 20 + [rng.choice(customer_ids)]),
                rng.choice(["Home"] * 8 + ["home", "", None, "all"]),
                invoice_ts.date() + timedelta(days=rng.choice([1] * 8 + [2, 40, -3])),
            )
            row = (
                *[None if rng.random() < 0.015 else value for value in row[:-1]],
                row[-1],
            )
            rows += [row] * rng.choice([1] * 9 + [3])
    return [
        *rows,
        make_invoice_line(
            "900",
            "10000",
            quantity=2**31 - 1,
            price="999999999999999.999",
            customer=None,
            time=DST_GAP_TIME,
        ),
        make_invoice_line(
            "901", "10000", quantity=-(2**31), price="30000", customer=50
        ),
        make_invoice_line(
            "902", "10002", time=NOON + timedelta(microseconds=1), customer=50
        ),
    ]


def _generate_messy_files(rng: random.Random) -> list[tuple]:
    column_values = [
        ["1", "C2", '"3"', ""],
        ["a1", "A1", " b ", ""],
        [
            "Mug",
            '"Mug, ""big"""',
            "Café €5 ™",
            '7" plate',
            '""',
            "back\\",
            '"never closed',
        ],
        ["1", "2", "-3", "+4", "", '"5"', "2147483647", "2147483648", "1.0", " 1"],
        [
            "1/7/2025 9:05",
            "12/31/2025 23:59",
            "2025-03-09 02:30:00",
            "",
            "2/30/2025 9:05",
            "2025-01-07T09:05:00",
        ],
        ["1", "2.5", "-0.125", "+3.00", "", "1.2345", "1e3", "NaN"],
        ["30412", "30412.0", "", "0", "999999999999999999", "-1", "30412.5"],
        ["Home", "Home", "Øland", "", "Home,extra"],
    ]
    rows = []
    for file_name in ("first.csv", "first again.csv", "50%+[b].csv"):
        records = [
            ",".join(
                rng.choice(values[: rng.choice([3, 99])]) for values in column_values
            )
            for _ in range(120)
        ]
        raw_lines = [CSV_HEADER, *records, "", CSV_HEADER, " ", "1,2,3", ",,,,,,,"]
        rows += [
            (file_name, line_no, NOON.date(), text.encode("cp1252"))
            for line_no, text in enumerate(raw_lines, start=1)
        ]
    return rows


def _generate_messy_rules(rng: random.Random) -> list[tuple]:
    def generate_condition() -> tuple | None:
        feature = rng.choice([*FEATURES, "Recency", "customer_id", None])
        bounds = rng.choice([None, 0.0, 1.0, 2.0]), rng.choice(
            [None, 1.0, 3.0, 20.0, float("inf")]
        )
        return rng.choice([(feature, *bounds)] * 15 + [None])

    rules = [
        (
            rule_id,
            rng.choice([2, 9, 10]),
            rng.choice([0, 1, 3, 5]),
            [generate_condition() for _ in range(rng.randrange(1, 4))],
        )
        for rule_id in rng.sample(range(100), 24)
    ]
    return [*rules, (100, 9, 4, [])]


_CATEGORY_TREE_RESPONSES = (
    '{"data": {"category_list": [{"catid": 1, "name": "Bath  Time", "children": [{"catid": 2}, {"catid": 2}, {}]}]}}',
    '{"data": {"category_list": [{"catid": 3, "name": "Caf\\u00e9", "children": null}, null, {"catid": 4}]}}',
    '{"data": {"category_list": [{"name": "No id", "children": [{"catid": 5}]}, {"catid": 6, "name": ""}]}}',
    '{"data": {"category_list": {"catid": 1, "name": "Not a list"}}}',
    '{"data": {"category_list": [{"catid": 1, "name": "Cut"}, {"cat',
    '{"error": 5}',
    None,
)

_SHOP_RESPONSES = (
    '{"data": {"is_verified": true, "shop_location": "K\\u00f6ln\\n", "rating_star": 4, "item_count": 7}}',
    '{"data": {"is_verified": "true", "shop_location": 5, "rating_star": 4.25, "item_count": 1.5, "rating_bad": -1}}',
    '{"data": {"shop_location": "", "item_count": "7", "follower_count": 9223372036854775808, "rating_star": "4"}}',
    ' {"data": {}} ',
    '{"data": {"item_count": 1}} trailing',
    '{"data": {"item_count": 1}, "more": "cut',
    '[{"data": {}}]',
    '{"data": []}',
    '{"data": null}',
    "<html>busy</html>",
    "",
    None,
)
