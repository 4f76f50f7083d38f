"""Starting the jobs as programs of their own, as a scheduler does."""

from __future__ import annotations

import os
import re
import shlex
import subprocess
import sys
from pathlib import Path

from pyspark.sql import SparkSession

# Settings that a started program takes over from the session that starts it.
SHARED_SETTINGS = ("spark.master", "spark.checkpoint.dir", "spark.sql.warehouse.dir", "spark.sql.shuffle.partitions",
                   "spark.driver.memory", "spark.ui.enabled")
# And all settings with these names: of the stores that tables lie in, and of the executors.
SHARED_GROUPS = ("spark.hadoop.", "spark.executor.")
# How a program starts on a cluster. Each executor is slow in its first tasks, so there is
# one at first, and more as soon as tasks wait. The driver only plans a few queries: it is
# compiled quickly, not thoroughly, and collects its garbage before the heap is full.
ON_CLUSTER = {"spark.dynamicAllocation.enabled": "true", "spark.dynamicAllocation.minExecutors": "1",
              "spark.driver.extraJavaOptions": "-XX:+UseSerialGC -XX:TieredStopAtLevel=1 -XX:MetaspaceSize=160m"}


def start_program(spark: SparkSession, job: str, lake: str, *options: str) -> tuple[int, str]:
    """Run one job in a new process with a Spark session of its own; its exit status and messages."""
    conf = spark.sparkContext.getConf()
    settings = {name: value for name, value in conf.getAll()
                if name in SHARED_SETTINGS or name.startswith(SHARED_GROUPS) and name != "spark.executor.id"}
    settings.setdefault("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir() or "")
    if not re.match(r"local(\[|$)", settings["spark.master"]):
        settings |= ON_CLUSTER
    arguments = " ".join(f"--conf {shlex.quote(f'{name}={value}')}" for name, value in settings.items() if value)
    package = str(Path(__file__).resolve().parents[2])
    # Without what ties a Python process to the JVM of this session.
    inherited = {name: value for name, value in os.environ.items() if not name.startswith(("PYSPARK_GATEWAY", "SPARK_ENV_LOADED"))}
    environment = inherited | {"PYSPARK_SUBMIT_ARGS": f"{arguments} pyspark-shell",
                               "PYTHONPATH": os.pathsep.join(filter(None, [package, os.environ.get("PYTHONPATH")]))}
    done = subprocess.run([sys.executable, "-m", "tidemark", job, "--lake", lake, *options],
                          env=environment, capture_output=True, text=True, check=False)
    return done.returncode, done.stderr
