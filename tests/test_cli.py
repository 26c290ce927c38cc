"""The command line lists jobs and runs one into a new Parquet folder."""

from __future__ import annotations

import uuid

from ferrox.__main__ import jobs, main
from ferrox.session import shared_dir


def test_jobs_are_listed():
    names = jobs()
    assert "flowers.class_route_counts" in names and "streams.stream_word_count" in names
    assert main(["list"]) == 0


def test_run_writes_the_result(spark, small_tables):
    out = f"{shared_dir(spark)}/test-cli-{uuid.uuid4().hex[:8]}"
    assert main(["run", "flowers.class_route_counts", small_tables, out]) == 0
    assert spark.read.parquet(out).columns == ["predicted", "topic", "partition", "n"]
    assert main(["run", "no.such_job", small_tables, out + "x"]) == 2
