"""Fixtures for the corpus tests."""

from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


@pytest.fixture
def plans_until():
    """Yield a function returning the physical plans of a result and every DataFrame written to Parquet so far."""
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        write_parquet(writer, *args, **kwargs)

    def get_physical_plans(result_df: DataFrame) -> str:
        return "\n".join(
            df._jdf.queryExecution().executedPlan().toString()
            for df in [*written_dfs, result_df]
        )

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield get_physical_plans
