"""Run counters and audit reports over run_history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import DIMENSION_JOB, Feed
from tidemark.operators.quality import is_valid, since


def run_metrics(bronze: DataFrame, feed: Feed, mark_micros: int | None) -> DataFrame:
    """Counters of one refine run: read, rejected, redundant copies, written, next mark.

    Keys are first collapsed per (dedup key, validity) with map-side partial
    aggregation, so a hot key costs one row per map task; a one-row total follows.
    Law: read = rejected + duplicates + written.
    """
    increment = since(bronze, "ingestion_time", mark_micros, date_parts=True)
    per_key = (increment.withColumn("_valid", is_valid(feed))
               .groupBy(*feed.dedupe_keys, "_valid")
               .agg(F.count(F.lit(1)).alias("_n"), F.max("ingestion_time").alias("_last")))
    valid = F.col("_valid")
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("records_read"),
        F.coalesce(F.sum(F.when(~valid, F.col("_n"))), F.lit(0)).alias("records_rejected"),
        F.count_if(valid).alias("records_written"),
        F.coalesce(F.sum(F.when(valid, F.col("_n"))), F.lit(0)).alias("_valid_rows"),
        F.max("_last").alias("next_mark"),
    )
    return totals.select(
        F.col("records_read").cast("long"), F.col("records_rejected").cast("long"),
        (F.col("_valid_rows") - F.col("records_written")).cast("long").alias("records_duplicates"),
        F.col("records_written").cast("long"), "next_mark",
    )


def history_summary(history: DataFrame) -> DataFrame:
    """Daily summary per job: runs, failures, empty runs, record totals, longest run."""
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return (history.groupBy("job_name", F.to_date("start_time").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
                 F.count_if((F.col("status") == "SUCCESS") & (F.col("records_read") == 0)).alias("empty_runs"),
                 F.sum("records_read").cast("long").alias("records_read"),
                 F.sum("records_written").cast("long").alias("records_written"),
                 F.sum("records_rejected").cast("long").alias("records_rejected"),
                 F.max(duration).cast("double").alias("max_duration_seconds")))


def latest_runs(history: DataFrame) -> DataFrame:
    """Latest run per job, its last successful finish and the failures since its last success."""
    ok, failed = F.col("status") == "SUCCESS", F.col("status") == "FAILED"
    per_job = Window.partitionBy("job_name")
    h = history.withColumn("_last_ok_start", F.max(F.when(ok, F.col("start_time"))).over(per_job))
    latest_cols = ["run_id", "status", "start_time", "end_time", "records_read", "records_written", "error_message"]
    agg = h.groupBy("job_name").agg(
        F.max_by(F.struct(*latest_cols), F.struct("start_time", "run_id")).alias("_latest"),
        F.max(F.when(ok, F.col("end_time"))).alias("last_success_end"),
        F.count_if(failed & (F.col("_last_ok_start").isNull() | (F.col("start_time") > F.col("_last_ok_start"))))
        .cast("long").alias("failures_since_success"),
    )
    return agg.select("job_name", *[F.col(f"_latest.{c}").alias(c) for c in latest_cols],
                      "last_success_end", "failures_since_success")


def conservation_breaks(history: DataFrame) -> DataFrame:
    """One row per (run, rule) the run breaks; NULL counts break no count rule."""
    read, written, rejected, dups = (F.col(c) for c in
                                     ("records_read", "records_written", "records_rejected", "records_duplicates"))
    status, error = F.col("status"), F.col("error_message")
    counts = [read, written, rejected, dups]

    def holds(c):
        return F.coalesce(c, F.lit(False))

    rules = {
        "counts_exceed_read": holds(rejected + written > read)
        | (dups.isNotNull() & holds(read != rejected + dups + written)),
        "negative_count": F.greatest(*[holds(c < 0) for c in counts]),
        "failed_with_counts": (status == "FAILED") & F.greatest(*[holds(c != 0) for c in counts]),
        "failed_without_error": (status == "FAILED") & (error.isNull() | error.rlike(r"^\s*$")),
        "success_with_error": (status == "SUCCESS") & error.isNotNull(),
        "dimension_rejects": (F.col("job_name") == DIMENSION_JOB) & holds(rejected != 0),
        "ends_before_start": holds(F.col("end_time") < F.col("start_time")),
        "unknown_status": status.isNull() | ~status.isin("SUCCESS", "FAILED"),
    }
    checks = F.array(*[F.struct(F.lit(name).alias("rule"), holds(cond).alias("broken"))
                       for name, cond in rules.items()])
    return (history.select("run_id", "job_name", F.inline(checks))
            .where("broken").select("run_id", "job_name", "rule"))
