"""The command line runs a job and prints its result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile


def test_cli_prints_event_type_counts(small_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [
            sys.executable,
            "-m",
            "clickpulse",
            "event_type_counts",
            small_dir,
            "--master",
            "local[2]",
            "--checkpoint-dir",
            tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        ],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "event_count" in out.stdout and "view" in out.stdout
