"""Fixtures for the text operator tests."""

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import table


@pytest.fixture
def location(tmp_path):
    """Return a function that writes tables to a new directory, treating lists as document rows."""
    counter = count()

    def write_tables(**tables):
        folder = tmp_path / f"location-{next(counter)}"
        folder.mkdir()
        for name, rows in tables.items():
            rows = rows if isinstance(rows, pa.Table) else table(rows)
            pq.write_table(rows, folder / f"{name}.parquet")
        return str(folder)

    return write_tables
