"""Test data builders and result comparison helpers. All people, shops and addresses here are fictional."""

import math
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.plans.snapshot import TABLES
from ordermill.sources.landing import LandingZone

TODAY = date(2026, 12, 3)
NOON = datetime(2026, 12, 1, 12, tzinfo=UTC)
HEADER = ",".join(schemas.SOURCE_COLUMNS)

VALID_SOURCE_ROW = {
    "order_id": "A",
    "order_date": "2026-11-30",
    "customer_id": "C1",
    "customer_email": "buyer@shop.example",
    "product_name": "Kettle",
    "category": "Kitchen",
    "quantity": "2",
    "unit_price": "5.00",
    "revenue": "10.00",
    "store_name": "Main",
    "shipping_city": "Springs",
    "shipping_state": "CA",
    "shipping_zip": "12345",
}


def snapshot_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def december(day: int) -> date:
    return date(2026, 12, day)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_df(spark: SparkSession, schema: schemas.Schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return table(
        spark,
        schemas.to_ddl(schema),
        [tuple(row.get(name) for name in schema) for row in rows],
    )


def make_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create raw order lines, applying each row as overrides to valid defaults."""
    audit = {"source_file": "a.csv", "load_date": december(1), "loaded_at": NOON}
    return make_df(
        spark,
        schemas.RAW,
        [
            VALID_SOURCE_ROW | audit | {"row_ordinal": n} | row
            for n, row in enumerate(rows, 1)
        ],
    )


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create silver order lines, applying each row as overrides to valid defaults."""
    typed_defaults = {"order_date": date(2026, 11, 30), "quantity": 2, "dq_flags": []}
    audit = {"source_file": "a.csv", "load_date": december(1), "loaded_at": NOON}
    lines = [VALID_SOURCE_ROW | typed_defaults | audit | row for row in rows]
    typed_lines = [
        line | {name: Decimal(line[name]) for name in ("unit_price", "revenue")}
        for line in lines
    ]
    return make_df(spark, schemas.SILVER, typed_lines)


def make_event(
    event_id: str, object_name: str, minute: int = 0, generation: str = "1"
) -> dict:
    """Build a file upload event timestamped `minute` minutes after noon."""
    metadata = {
        "bucket_name": "bucket",
        "generation": generation,
        "time_created": NOON + timedelta(minutes=minute),
    }
    return {"event_id": event_id, "object_name": object_name} | metadata


def run(pipeline_id: str, file_name: str, status: str = "SUCCESS", **overrides) -> dict:
    """Build a ledger row for a pipeline run that started at noon."""
    file_fields = {
        "dedupe_key": f"bucket/incoming/{file_name}/1",
        "file_name": file_name,
    }
    run_fields = {
        "pipeline_id": pipeline_id,
        "pipeline_status": status,
        "processed_at": NOON,
    }
    return (
        make_event(f"event-of-{pipeline_id}", f"incoming/{file_name}")
        | file_fields
        | run_fields
        | overrides
    )


def upload(landing: LandingZone, contents: dict[str, str]) -> None:
    landing.upload(
        table(landing.spark, "object_name string, content string", contents.items())
    )


def object_names(landing: LandingZone) -> list[str]:
    return [name for (name,) in collect_sorted(landing.objects(), "object_name")]


def make_csv_text(*rows: dict) -> str:
    """Build the text of a CSV export, applying each row as overrides to valid defaults."""
    return (
        "\n".join(
            [HEADER, *(",".join((VALID_SOURCE_ROW | row).values()) for row in rows)]
        )
        + "\n"
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def data_files(path: str) -> dict[str, int]:
    """Map each Parquet file under a local directory to its modification time."""
    root = Path(path.removeprefix("file:"))
    return {
        str(file.relative_to(root)): file.stat().st_mtime_ns
        for file in root.rglob("*.parquet")
    }


def shuffled_columns(plans: Iterable[str]) -> list[set[str]]:
    """Return the input columns of each shuffle in the formatted query plans."""
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", "\n".join(plans))
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = f"{snapshot_dir}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=_sort_key
    )


def _sort_key(row: tuple) -> list:
    non_float_values = (
        repr(value) if isinstance(value, list) else value
        for value in row
        if not isinstance(value, float)
    )
    return [(value is not None, value) for value in non_float_values]
