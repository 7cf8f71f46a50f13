"""Fixtures for testing named queries on small inputs with hand-computed expected results."""

import pytest

from fleetsentry.catalog import discover_queries
from tests.builders import write_input_file
from tests.comparison import collect_sorted_values


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables and return sorted values of the space-separated columns."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list:
        for table_name, rows in tables.items():
            write_input_file(tmp_path, table_name, rows)
        return collect_sorted_values(
            discover_queries()[query_name](spark, str(tmp_path)), *columns.split()
        )

    return run_query
