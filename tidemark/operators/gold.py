"""Gold tables: key figures per customer, daily transaction figures, customer risk over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.feeds import CUSTOMER_KEY
from tidemark.operators.ranking import first_per_key
from tidemark.operators.scd2 import current_rows
from tidemark.operators.versions import valid_at, version_lists

KEY = CUSTOMER_KEY
DAILY_ATTRIBUTES = ("transaction_type", "channel", "city", "merchant")


def total_amount(amount: str = "amount") -> Column:
    """Sum of the amounts that are numbers; 0 if there is none."""
    return F.coalesce(F.sum(F.when(~F.isnan(amount), F.col(amount))), F.lit(0.0))


def customer_kpis(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per customer of either table: current profile, and figures of the customer's transactions.

    Transactions are first totalled per account, with partial totals before the
    shuffle, so that a customer with very many sends few rows and is spread by account.
    """
    accounts = (transactions.groupBy(KEY, "account_id")
                .agg(F.count(F.lit(1)).alias("n"), total_amount().alias("amount"), F.max("ingestion_time").alias("last")))
    figures = accounts.groupBy(KEY).agg(
        F.sum("n").alias("transactions"), F.sum("amount").alias("total_amount"),
        F.count("account_id").alias("accounts"), F.max("last").alias("last_arrival"))
    latest = first_per_key(current_rows(dim), [KEY], [F.desc("effective_from"), F.desc("customer_sk")])
    profile = latest.select(KEY, "customer_name", "city", "risk_rating")
    return profile.join(figures, KEY, "full").select(
        KEY, "customer_name", "city", "risk_rating", F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"), F.coalesce("accounts", F.lit(0)).alias("accounts"), "last_arrival")


def daily_figures(transactions: DataFrame, attributes: tuple[str, ...] = DAILY_ATTRIBUTES) -> DataFrame:
    """Number, customers and value of transactions per arrival date: of all, and per value of each attribute.

    Totalled per customer first, so that a day's figures for all transactions don't meet in one task as rows.
    """
    groups = F.array(F.struct(F.lit("all").alias("attribute"), F.lit(None).cast("string").alias("value")),
                     *(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes))
    rows = transactions.select(F.to_date("ingestion_time").alias("arrival_date"), KEY, "amount", F.inline(groups))
    per_customer = rows.groupBy("arrival_date", "attribute", "value", KEY).agg(
        F.count(F.lit(1)).alias("n"), total_amount().alias("amount"))
    return per_customer.groupBy("arrival_date", "attribute", "value").agg(
        F.sum("n").alias("transactions"), F.count(KEY).alias("customers"), F.sum("amount").alias("total_amount"))


def rating_changes(dim: DataFrame) -> DataFrame:
    """``date, risk_rating, change``: by how much the customers with a rating grow on a date.

    A customer has on a date the rating of the version valid at the midnight that
    ends it. Versions may overlap, so each customer's times are cut wherever one
    begins or ends, and the valid one is looked up for each piece.
    """
    versions = F.col("versions")
    times = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.transform(
        versions, lambda v: F.array(v["effective_from"], v["effective_to"]))))))
    pieces = (version_lists(dim, ("risk_rating",)).withColumn("times", times)
              .select(KEY, "versions", F.posexplode("times").alias("i", "start"), F.get("times", F.col("i") + 1).alias("end"))
              .withColumn("version", valid_at(versions, F.col("start"))).where(F.col("version").isNotNull()))

    def first_date(instant: str) -> Column:
        """The first date that ends at or after an instant."""
        return F.to_date(F.timestamp_micros(F.unix_micros(instant) - 1))

    ends = F.array(F.struct(first_date("start").alias("date"), F.lit(1).alias("change")),
                   F.struct(first_date("end").alias("date"), F.lit(-1).alias("change")))
    return (pieces.select(F.col("version.risk_rating").alias("risk_rating"), F.inline(ends)).where(F.col("date").isNotNull())
            .groupBy("date", "risk_rating").agg(F.sum("change").alias("change")))


def risk_trend(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Customers and spending per date and risk rating, for dates on which a transaction arrived.

    ``facts`` carry the ``customer_rating`` of the version that was valid when they
    arrived. Customers are counted from the changes of their ratings: no customer is
    repeated for every date.
    """
    spent = facts.groupBy(F.to_date("ingestion_time").alias("date"), F.col("customer_rating").alias("risk_rating")).agg(
        F.count(F.lit(1)).alias("transactions"), total_amount().alias("total_amount"))
    # Calendar dates, so there are few.
    dates = [r["date"] for r in facts.select(F.to_date("ingestion_time").alias("date")).distinct().collect()]
    changes = rating_changes(dim)
    ratings = changes.select("risk_rating").distinct().withColumn(
        "date", F.explode(F.lit(dates) if dates else F.array().cast("array<date>")))
    so_far = Window.partitionBy("risk_rating").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = (changes.select("date", "risk_rating", "change", F.lit(False).alias("asked"))
            .unionByName(ratings.select("date", "risk_rating", F.lit(0).alias("change"), F.lit(True).alias("asked")))
            .withColumn("customers", F.sum("change").over(so_far)).where("asked AND customers > 0"))
    same = (held["date"] == spent["date"]) & held["risk_rating"].eqNullSafe(spent["risk_rating"])
    return held.join(spent, same, "full").select(
        F.coalesce(held["date"], spent["date"]).alias("date"), F.coalesce(held["risk_rating"], spent["risk_rating"]).alias("risk_rating"),
        F.coalesce("customers", F.lit(0)).alias("customers"), F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"))
