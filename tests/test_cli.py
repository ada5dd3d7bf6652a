"""The command-line entry runs a job and shows or stores its result."""

import os

from chargeline.__main__ import available_jobs, main


def test_every_job_is_offered():
    jobs = available_jobs()
    assert {"end_to_end_refresh", "feature_panel", "console_request_stream"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)


def test_job_result_is_written_to_a_new_folder(spark, small_root, scratch):
    out = os.path.join(scratch, "states")
    main(["state_list", small_root, "--output", out])
    assert spark.read.parquet(out).count() > 0
