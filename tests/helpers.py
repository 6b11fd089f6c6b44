"""Helpers for building test inputs and comparing results with expected rows or DuckDB output."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.streaming import DataStreamWriter
from comarca.storage import filesystem


def write_delivery_file(
    folder: Path, file_id: int, content: str | bytes, received: int | None = None
) -> str:
    """Write a file to a delivery folder and return the folder path."""
    folder.mkdir(exist_ok=True)
    name = f"delivery_{file_id}_{file_id if received is None else received}.csv"
    (folder / name).write_bytes(
        content.encode() if isinstance(content, str) else content
    )
    return str(folder)


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session configs, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def fail_at_commit(number: int, after_writing: bool = False) -> Iterator[None]:
    """Make the job in the block fail at its nth commit, just before or just after writing it."""
    create_text = filesystem.create_text
    call_counter = count(1)

    def create_or_fail(*args: object) -> None:
        should_fail = next(call_counter) == number
        if after_writing or not should_fail:
            create_text(*args)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with patch.object(filesystem, "create_text", create_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


class CapturedPlans(list[str]):
    """The physical plans of executed actions."""

    def naming(self, pattern: str) -> list[str]:
        """Return all plan lines that match the regex `pattern`."""
        return [
            line
            for plan in self
            for line in plan.splitlines()
            if re.search(pattern, line)
        ]


_active_capture: ContextVar[CapturedPlans] = ContextVar("recording")


@contextmanager
def capture_plans() -> Iterator[CapturedPlans]:
    """Capture the physical plan of every write and collect in the block, or in work it starts."""
    token = _active_capture.set(CapturedPlans())
    try:
        yield _active_capture.get()
    finally:
        _active_capture.reset(token)


@contextmanager
def instrument_actions() -> Iterator[None]:
    """Patch DataFrame actions so `capture_plans` records them, including inside `foreachBatch`."""

    def instrument(action):
        def wrapper(instance, *args, **kwargs):
            if (plans := _active_capture.get(None)) is not None:
                df = instance._df if isinstance(instance, DataFrameWriter) else instance
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(instance, *args, **kwargs)

        return wrapper

    def foreach_batch_with_context(
        writer, batch_fn, original=DataStreamWriter.foreachBatch
    ):
        return original(writer, partial(copy_context().run, batch_fn))

    actions = {
        DataFrameWriter: ["parquet", "csv"],
        ClassicFrame: ["collect", "toArrow"],
    }
    with ExitStack() as patches:
        patches.enter_context(
            patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_context)
        )
        for cls, method_names in actions.items():
            for name in method_names:
                patches.enter_context(
                    patch.object(cls, name, instrument(getattr(cls, name)))
                )
        yield


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with a view per Parquet table in `data_dir`; return column names and rows."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()
    finally:
        connection.close()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timezone-aware timestamps."""
    return list(zip(*df.toArrow().to_pydict().values(), strict=True))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point error."""
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _order(row: tuple) -> tuple:
    row = [value.timestamp() if isinstance(value, datetime) else value for value in row]
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
