"""What stored steps leave on disk."""

import subprocess
import sys

STEPS = """
import pathlib, sys, time
from claimslake.session import build_session, stored

def left():
    deadline = time.time() + 10
    while (files := [*pathlib.Path(sys.argv[1]).rglob("shuffle_*.data")]) and time.time() < deadline:
        time.sleep(0.2)
    return len(files)

spark = build_session(master="local[2]", conf={"spark.local.dir": sys.argv[1], "spark.checkpoint.dir": sys.argv[1] + "/shared", "spark.sql.shuffle.partitions": "3"})
setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
before = spark.conf.get(setting)
rows = stored(spark.range(1000).repartition("id"))
print("left", left(), rows.count(), spark.conf.get(setting) == before)
"""


def test_stored_rows_leave_no_shuffle_files(tmp_path):
    out = subprocess.run([sys.executable, "-c", STEPS, str(tmp_path)], capture_output=True, text=True, check=True, timeout=300).stdout
    assert "left 0 1000 True" in out
