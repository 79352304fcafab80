"""Comparing results with DuckDB's and with each other, regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A forecast that lies exactly on a half may be rounded either way in its fourth decimal.
_TOLERANCES = {pa.float64(): 1e-7, pa.decimal128(18, 4): 1.01e-4}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Runs DuckDB SQL with each table of the folder as a view."""
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "**" / "*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return database.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The same column names and types, and the same rows in any order."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.schema.names:
        ours, theirs = actual[name], expected[name]
        if ours.equals(theirs):
            continue
        if ours.type in _TOLERANCES:
            numbers = [
                column.cast(pa.float64()).to_numpy() for column in (ours, theirs)
            ]
            same = np.isclose(
                *numbers, rtol=1e-10, atol=_TOLERANCES[ours.type], equal_nan=True
            )
            same &= ours.is_null().to_numpy() == theirs.is_null().to_numpy()
        else:
            same = np.array(
                [a == b for a, b in zip(ours.to_pylist(), theirs.to_pylist())]
            )
        first = int(same.argmin())
        assert same.all(), (
            f"{name} differs in {(~same).sum()} rows, first in "
            f"{actual.slice(first, 1).to_pylist()} != {expected.slice(first, 1).to_pylist()}"
        )


def assert_same_columns(actual: DataFrame, expected: pa.Table) -> None:
    """As `assert_same_rows`, for just those columns that `expected` has."""
    assert expected.num_rows > 0
    assert_same_rows(actual.select(*expected.column_names), expected)


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The frame's rows, or just some columns of them, as sorted tuples."""
    selected = frame.select(*columns) if columns else frame
    rows = map(tuple, selected.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sort_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    exact_first = sorted(table.schema, key=lambda column: column.type in _TOLERANCES)
    return table.sort_by([(column.name, "ascending") for column in exact_first])
