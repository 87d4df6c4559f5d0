"""Test helpers for comparing results, overriding Spark configuration and inspecting query plans."""

import math
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa

from reelworks.queries.expected import prepend_shared_ctes
from reelworks.sources.tables import SCHEMAS


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB with access to the tables in ``data_dir`` and the shared CTEs."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
            )
        return connection.sql(prepend_shared_ctes(statement)).to_arrow_table()


def collect_rows(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def get_schema_fields(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def assert_same_rows(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that rows match, allowing for floating-point summation error and treating NaNs as equal."""
    actual, expected = [
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    ]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def disable_coalescing_and_broadcast(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df, node_prefix: str) -> list[dict[str, int]]:
    """Execute ``df`` and return the SQL metrics of plan nodes whose names start with ``node_prefix``, root first."""

    def walk(node):
        if node.nodeName().startswith(node_prefix):
            names = node.metrics().keys().mkString(",").split(",")
            yield {name: node.metrics().apply(name).value() for name in names}
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


class ScanMetrics(NamedTuple):
    files: int
    rows: int


def collect_scan_metrics(df) -> ScanMetrics:
    """Execute ``df`` and return the total file and row counts of its Parquet scans."""
    scans = collect_plan_metrics(df, "Scan parquet")
    return ScanMetrics(
        *(sum(scan[name] for scan in scans) for name in ("numFiles", "numOutputRows"))
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=1e-12
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]
