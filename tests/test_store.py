"""Compaction of the dimension and the mark log, and jobs as programs."""

import tempfile
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark import __main__ as programs
from tidemark.feeds import DIMENSION_JOB, PROFILES
from tidemark.plans.jobs import LoadRejected, load_dimension
from tidemark.plans.programs import start_program
from tidemark.plans.store import Lake
from tidemark.sources import control
from tidemark.sources.control import Version, micros
from tidemark.sources.lake import append_layer, table_path


def R(day):
    return datetime(2025, 7, day, tzinfo=UTC)


def fresh_lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="tidemark-lake-"))


def silver(spark, day, **cities):
    """Made-up updates of one refine run: the city of each customer."""
    rows = [(c, c, f"{c}@x", None, city, "LOW", "2025-06-01T00:00:00", R(day), 2025, 7, day, R(day), "bronze") for c, city in cities.items()]
    return spark.createDataFrame(rows, PROFILES.silver)


def seen(lake):
    return sorted(map(str, lake.dimension.read().collect()))


def test_compaction_keeps_what_readers_see_and_the_paths_few(spark):
    lake = fresh_lake(spark)
    for day in range(1, 6):
        load_dimension(lake, silver(spark, day, a=f"city {day}", b="same", **{f"new{day}": "x"}), R(day))
    before, marks = seen(lake), lake.marks.table().collect()
    assert len(lake.dimension.versions()) == 5
    lake.dimension.compact()
    assert seen(lake) == before and lake.marks.table().collect() == marks
    assert len(lake.dimension.versions()) == 1
    lake.dimension.compact()  # nothing left to fold
    assert seen(lake) == before and len(lake.dimension.versions()) == 1
    # The next load numbers on from the largest key of all rows, closed ones included.
    top = lake.dimension.read().agg(F.max("customer_sk")).first()[0]
    load_dimension(lake, silver(spark, 6, a="city 6"), R(6))
    opened = lake.dimension.read().where("effective_from = timestamp'2025-07-06 00:00:00'").collect()
    assert [r["customer_sk"] for r in opened] == [top + 1] and len(lake.dimension.versions()) == 2


def test_a_load_during_compaction_stays_on_top(spark, monkeypatch):
    lake = fresh_lake(spark)
    for day in (1, 2):
        load_dimension(lake, silver(spark, day, a=f"city {day}", b="same"), R(day))
    write = lake.dimension.write_version

    def write_slowly(parts, run_id, before=None):
        version = write(parts, run_id, before)
        monkeypatch.undo()
        load_dimension(lake, silver(spark, 3, a="city 3", c="x"), R(3))
        return version

    monkeypatch.setattr(lake.dimension, "write_version", write_slowly)
    lake.dimension.compact()
    current = {r["customer_id"]: r["city"] for r in lake.dimension.current().collect()}
    assert current == {"a": "city 3", "b": "same", "c": "x"}
    assert lake.dimension.read().count() == 5 and lake.dimension.read().select("customer_sk").distinct().count() == 5


def test_an_interrupted_compaction_is_harmless(spark, monkeypatch):
    lake = fresh_lake(spark)
    for day in (1, 2, 3):
        load_dimension(lake, silver(spark, day, a=f"city {day}"), R(day))
    before = seen(lake)

    def stop(*_, **__):
        raise KeyboardInterrupt

    for owner, step in ((lake.dimension, "write_version"), (lake.marks, "publish")):
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(owner, step, stop)
            lake.dimension.compact()
        assert seen(lake) == before
    lake.dimension.compact()
    assert seen(lake) == before and len(lake.dimension.versions()) == 1


def test_reading_marks_opens_few_files_after_many_runs(spark, monkeypatch):
    monkeypatch.setattr(control, "FOLD_AFTER", 4)
    lake, start = fresh_lake(spark), R(1)
    for i in range(17):
        lake.marks.commit("abc"[i % 3], micros(start + timedelta(hours=i % 7)), start + timedelta(days=i),
                          published=Version(f"v{i}", i) if i % 5 == 0 else None)
        assert len(lake.marks.log().inputFiles()) <= 8
    got = {r["job_name"]: (r["last_processed_timestamp"], r["updated_at"]) for r in lake.marks.table().collect()}
    for k, job in enumerate("abc"):
        runs = range(k, 17, 3)
        hours, days = max(i % 7 for i in runs), max(runs)
        assert got[job] == tuple(t.replace(tzinfo=None) for t in (start + timedelta(hours=hours), start + timedelta(days=days)))
    assert [v.path for v in lake.marks.published("a")] == ["v0", "v15"]


def test_a_row_appended_while_the_log_is_folded_is_read(spark):
    lake = fresh_lake(spark)
    lake.marks.commit("a", micros(R(1)), R(1))
    number, rows, _ = lake.marks._state()
    lake.marks.compact()
    # A run that looked for the folder before the snapshot was complete.
    late = rows.withColumns({"job_name": F.lit("b"), "revision": F.col("revision") + 1})
    late.write.mode("append").parquet(f"{lake.marks.path}/after={number}")
    assert {r["job_name"] for r in lake.marks.table().collect()} == {"a", "b"}
    lake.marks.compact()
    assert {r["job_name"] for r in lake.marks.table().collect()} == {"a", "b"}


def test_programs_report_failure_by_their_status(spark, sf01):
    lake = fresh_lake(spark)
    status, _ = start_program(spark, "ingest-profiles", lake.layout.root, "--records", table_path(sf01, "profile_messages"))
    assert status == 0
    status, messages = start_program(spark, "refine-transactions", lake.layout.root)  # there is no bronze
    assert status != 0 and "PATH_NOT_FOUND" in messages
    assert lake.history.table().first()["status"] == "FAILED"


def test_a_null_customer_key_fails_the_load(spark, monkeypatch):
    lake = fresh_lake(spark)
    monkeypatch.setattr(type(spark), "stop", lambda _: None)  # the program shares the session of the tests
    append_layer(silver(spark, 1, a="x"), lake.layout.silver(PROFILES))
    programs.main(["load-dimension", "--lake", lake.layout.root, "--run-time", "2025-07-02"])
    before, mark = seen(lake), lake.marks.mark_micros(DIMENSION_JOB)
    # Made-up update that names no customer.
    append_layer(silver(spark, 3, a="y").withColumn("customer_id", F.lit(None).cast("string")), lake.layout.silver(PROFILES))
    with pytest.raises(LoadRejected):
        programs.main(["load-dimension", "--lake", lake.layout.root, "--run-time", "2025-07-04"])
    assert seen(lake) == before and lake.marks.mark_micros(DIMENSION_JOB) == mark
    last = lake.history.table().orderBy(F.desc("start_time")).first()
    assert last["status"] == "FAILED" and "customer_id" in last["error_message"]
