"""Helpers for building DataFrames and comparing them with expected rows."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditroll.operators.films import unpack_films


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized = [
        tuple(
            str(value.timestamp()) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def _values_match(a: object, b: object) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual_rows = _normalize_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} instead of {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table)


def films_of(spark: SparkSession, records: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a typed films DataFrame from (title, packed text) pairs, with page IDs starting at 1."""
    rows = [(page_id, *record) for page_id, record in enumerate(records, 1)]
    return unpack_films(
        create_df(spark, "page_id bigint, title string, text string", rows)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def measure_shuffle(df: DataFrame) -> tuple[float, float]:
    """Execute ``df`` and return the total rows and bytes shuffled in its final plan."""
    df.collect()
    stages = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)\w*, rowCount=([\d.E+]+)",
        get_query_plan(df),
    )
    assert stages
    n_bytes = sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit, _ in stages)
    return sum(float(n_rows) for *_, n_rows in stages), n_bytes


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def raise_simulated_failure(*_args: object, **_kwargs: object) -> None:
    raise SimulatedFailure
