"""How jobs start as programs, and that a first run spends no Spark job on an empty mark log."""

import shlex
from types import SimpleNamespace

import pytest
from pyspark import SparkConf

from tidemark.plans import programs
from tidemark.plans.store import Lake


def started_with(monkeypatch, master: str) -> dict[str, str]:
    """The settings of a program that a session with this master starts."""
    seen = {}

    def run(_, env, **options):
        words = shlex.split(env["PYSPARK_SUBMIT_ARGS"])
        seen.update(w.split("=", 1) for w in words if "=" in w)
        return SimpleNamespace(returncode=0, stderr="")

    # Made-up settings for this test; no cluster is asked.
    conf = SparkConf(loadDefaults=False).setAll([
        ("spark.master", master), ("spark.checkpoint.dir", "/shared"), ("spark.executor.id", "driver"),
        ("spark.executor.extraJavaOptions", "-Da=1 -Db=2"), ("spark.hadoop.fs.store.endpoint", "here")])
    monkeypatch.setattr(programs, "subprocess", SimpleNamespace(run=run))
    session = SimpleNamespace(sparkContext=SimpleNamespace(getConf=lambda: conf, getCheckpointDir=lambda: None))
    assert programs.start_program(session, "refine-profiles", "/lake") == (0, "")
    return seen


@pytest.mark.parametrize(("master", "grows"), [("spark://cluster:7077", "true"), ("local[4]", None), ("local", None)])
def test_program_reaches_the_same_stores_and_starts_small(spark, monkeypatch, master, grows):
    settings = started_with(monkeypatch, master)
    assert settings["spark.master"] == master and "spark.executor.id" not in settings
    assert settings["spark.hadoop.fs.store.endpoint"] == "here"
    assert settings["spark.executor.extraJavaOptions"] == "-Da=1 -Db=2"
    assert settings.get("spark.dynamicAllocation.enabled") == grows


def test_empty_mark_log_needs_no_job(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    spark.sparkContext.setJobGroup("empty marks", "first run")
    try:
        assert lake.marks.mark_micros("a job") is None and lake.dimension.versions() == []
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("empty marks")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
