"""A lost task is recomputed from lineage and the result is unchanged."""

from __future__ import annotations

import os
import subprocess
import sys

HERE = os.path.dirname(os.path.abspath(__file__))


def test_merged_edges_survive_a_failed_task(sf_small, tmp_path):
    out = tmp_path / "digest.txt"
    env = {**os.environ, "PYTHONPATH": os.path.dirname(HERE)}
    subprocess.run([sys.executable, os.path.join(HERE, "scripts", "failing_task_run.py"),
                    sf_small, str(out)], check=True, env=env, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    with_failure, without = out.read_text().splitlines()
    assert with_failure == without
    assert int(with_failure.split()[0]) > 0
