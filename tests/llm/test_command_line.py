"""Tests that the CLI can run a job on executors that do not have this package installed."""

import os
import subprocess
import sys
from pathlib import Path

from pyarrow import parquet

import spokehouse


def test_job_runs_when_package_is_only_on_driver(sample_feeds, tmp_path):
    bootstrap_code = (
        f"import sys; sys.path.insert(0, {str(Path(spokehouse.__file__).parents[1])!r}); "
        "from spokehouse.llm.__main__ import main; main()"
    )
    args = [
        "bpe_round_trip",
        f"--corpus={sample_feeds}",
        f"--output={tmp_path / 'result'}",
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}

    command = [sys.executable, "-c", bootstrap_code, *args]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)

    documents = parquet.read_table(f"{sample_feeds}/documents.parquet")
    assert parquet.read_table(tmp_path / "result").num_rows == documents.num_rows
