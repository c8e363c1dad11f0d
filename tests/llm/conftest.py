"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a function that writes a Parquet table to the corpus directory and returns that directory."""

    def write_table(name, rows, ddl):
        pq.write_table(make_arrow_table(rows, ddl), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_table
