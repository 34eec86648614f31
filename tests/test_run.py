"""The command-line runner finds every query and writes a result."""

import os

from shelfscope.plans import run
from tests.conftest import data_root


def test_runner_lists_and_writes(spark, scratch_dir):
    queries = run.available_queries()
    for name in ["loyalty_index", "repeat_rate", "substitution_scores", "confusion_report", "lines_ingest"]:
        assert name in queries
    out = os.path.join(scratch_dir, "report")
    run.main(["confusion_report", "--data", os.path.join(data_root(), "sf0.001"), "--out", out, "--format", "csv"])
    assert spark.read.option("header", True).csv(out).count() == 14
