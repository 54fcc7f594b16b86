"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reelyard.operators.sizing import HOT_KEY_ROWS_SETTING
from reelyard.schemas import TABLES

BASE_TIMESTAMP = datetime(2026, 1, 30, tzinfo=UTC)

# Exercise large-table code paths on small data: disable automatic broadcast joins and lower the hot-key threshold.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kolkata",
    HOT_KEY_ROWS_SETTING: "5",
}


def timestamp_at(**offset) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with its schema from TABLES. Ingestion sequence numbers and timestamps get defaults; other missing values are null."""
    schema = to_arrow_schema(TABLES[table_name])
    default_timestamps = {
        field.name: BASE_TIMESTAMP
        for field in schema
        if pa.types.is_timestamp(field.type)
    }
    has_sequence_column = pa.types.is_int64(schema[0].type)
    filled_rows = [
        ({schema[0].name: row_number} if has_sequence_column else {})
        | default_timestamps
        | row
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def table(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def create_df(spark, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    for table_name, rows in tables.items():
        arrow_table = build_arrow_table(table_name, rows)
        for file_index in range(files):
            append_parquet_file(
                data_dir,
                table_name,
                arrow_table.take(
                    pa.array(range(file_index, len(rows), files), pa.int64())
                ),
            )
    return str(data_dir)


def append_parquet_file(data_dir: Path, table_name: str, arrow_table: pa.Table) -> None:
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_text(path: str | Path, text: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory, with optional overrides by table name."""
    with duckdb.connect() as connection:
        connection.execute(
            "SET TimeZone = 'UTC'; SET memory_limit = '4GB'; SET temp_directory = ''"
        )
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql and path.stem not in table_overrides:
                connection.register(path.stem, pq.read_table(path))
        for table_name, arrow_table in table_overrides.items():
            connection.register(table_name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats to nine significant digits."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    sort_columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sort_columns)
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if not all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ):
            assert actual_row == expected_row, f"{actual_row} != {expected_row}"


def _sort_key(values) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark) -> Iterator[list[list[str]]]:
    """Capture the final plan nodes of each query run in the block. The yielded list is only populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    first_execution_id = get_next_execution_id()
    yield plans
    for execution_id in range(first_execution_id, get_next_execution_id()):
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append([nodes.apply(index).desc() for index in range(nodes.size())])
