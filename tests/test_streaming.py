"""Incremental ingest and console answers: complete and exactly once across restarts."""

import glob
import os

import pyarrow.parquet as pq
from chargeline.plans import jobs
from chargeline.plans.datasets import Datasets


def split_arrivals(table_path, folder, order_column, parts):
    """Write the rows of a table as ``parts`` files in arrival order."""
    table = pq.read_table(table_path).sort_by(order_column)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def drop_last_commit(checkpoint):
    """Forget the newest batch commit, as a stop right before committing would."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_job_goes_on_from_its_checkpoint(spark, small_root):
    first = jobs.incremental_charger_ingest(spark, small_root)
    again = jobs.incremental_charger_ingest(spark, small_root)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert again.count() == Datasets(spark, small_root).chargers.count()
