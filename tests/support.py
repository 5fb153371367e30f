"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from ratingflow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
    "map<string,bigint>": pa.map_(pa.string(), pa.int64()),
}
_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def write_tables(data_dir, **rows):
    """Write all ten tables as Parquet from lists of tuples. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table, ddl in SCHEMAS.items():
        columns = [column.split(" ") for column in ddl.split(", ")]
        schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def load(data_dir, table):
    """Read a test table into a pandas DataFrame."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def run_sql(statement, data_dir):
    """Run DuckDB SQL on the tables in ``data_dir`` and return its rows and (name, type) pairs."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        types = [
            _SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return result.fetchall(), list(zip(result.columns, types))


def run_sql_to_pandas(statement, data_dir):
    """Run DuckDB SQL and return the result as a pandas DataFrame."""
    rows, columns = run_sql(statement, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def root_mean_square(errors):
    return math.sqrt((errors**2).mean())


def assert_matches_sql(df, statement, data_dir):
    rows, columns = run_sql(statement, data_dir)
    assert df.dtypes == columns
    assert_same_rows(df, rows)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual, expected = (_sorted_rows(rows) for rows in (actual, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} is not {expected_row}"


def _sorted_rows(rows):
    def sort_key(row):
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=sort_key
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
