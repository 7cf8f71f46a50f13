"""Test harness that restarts a streaming job for each batch of input."""

from pathlib import Path

import pytest

from fleetsentry.streaming.queries import Job
from tests.builders import write_input_file


class Deployment:
    """An input data directory and a job working directory that persist across runs."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.data_dir = folder / "data"
        self.home = folder / "home"

    def run(self, query, **rows_by_table: list[dict]):
        """Append a file to each named table, process all available input and return the output."""
        for table_name, rows in rows_by_table.items():
            write_input_file(self.data_dir, table_name, rows)
        return query(self.spark, str(self.data_dir), Job(str(self.home)))

    def crash(self) -> None:
        """Simulate each stream crashing between its last sink write and the checkpoint commit."""
        for commits_dir in self.home.glob("progress/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / file_name).unlink(missing_ok=True)


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(spark, tmp_path)
