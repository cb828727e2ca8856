from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from kinfold import definitions
from tests.made_up import SCHEMAS


def parametrize_job(job_name: str, *datasets: str):
    """Parametrize a test so that `result` holds the job's output for each input dataset."""
    return pytest.mark.parametrize(
        ("name", "tables"), [(job_name, dataset) for dataset in datasets], ids=datasets
    )


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition in DuckDB against the tables in `data_dir` and return its rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        cursor = connection.execute(definitions.build_query(name))
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the given input table."""
    arrow_table = pa.Table.from_pylist(rows, SCHEMAS[table])
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
