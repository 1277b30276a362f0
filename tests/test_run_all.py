"""The run-all entry point writes every result once and resumes after a stop."""

from __future__ import annotations

import os
import tempfile

from bankflow.plans import jobs, run_all
from bankflow.sources import publish
from tests.conftest import data_dir


def _listing(folder):
    out = []
    for root, _, files in os.walk(folder):
        if "_staging" in root:
            continue
        out.extend(os.path.join(root, f) for f in files)
    return sorted(out)


def test_run_all_then_resume(spark):
    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    # A stopped earlier attempt: one result already complete, nothing else.
    publish.publish_once(jobs.txn_type_summary(spark, folder), os.path.join(out, "txn_type_summary"))
    before = _listing(os.path.join(out, "txn_type_summary"))

    first = {r["result_name"]: r["row_count"] for r in run_all.run_all_analyses(spark, folder, out).collect()}
    assert list(first) == list(run_all.RESULT_NAMES)
    assert _listing(os.path.join(out, "txn_type_summary")) == before
    for name, count in first.items():
        if name == "balance_cohort_percentages":
            continue
        assert count == getattr(jobs, name)(spark, folder).count(), name
    assert first["balance_cohort_percentages"] == 1

    written = _listing(out)
    second = {r["result_name"]: r["row_count"] for r in run_all.run_all_analyses(spark, folder, out).collect()}
    assert second == first
    assert _listing(out) == written
