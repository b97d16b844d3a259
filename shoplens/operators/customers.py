"""Active customers of any period, from one small stored summary per day, and how many come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import money, month_start, ratio
from shoplens.operators.reports import customer_key
from shoplens.session import reliable_checkpoint
from shoplens.sources.tables import stored_table

# 2**14 counters: a standard error of 0.8 %, in at most 16 KB a day however many customers pay.
SKETCH_BITS = 14
SUMMARIES = "day date, customers binary, month date"


def summarize_days(pos_payment: DataFrame, target: str) -> None:
    """Store one distinct-count sketch of the paying customers for each day of ``pos_payment``.

    Sketches merge without counting a customer twice, so payments may come in any parts, and again.
    A day that is stored already is merged with the new payments; all other days keep their summaries.
    Months are folders, and only those that ``pos_payment`` touches are written.
    """
    paid = pos_payment.select(F.to_date("payment_date").alias("day"), customer_key().alias("customer"))
    fresh = paid.where("customer is not null and day is not null").groupBy("day").agg(F.hll_sketch_agg("customer", SKETCH_BITS).alias("customers"))
    fresh = fresh.withColumn("month", month_start("day"))
    stored = stored_table(pos_payment.sparkSession, target, SUMMARIES)
    if stored is not None:
        fresh = reliable_checkpoint(fresh)
        all_days = fresh.unionByName(stored.join(fresh.select("month").distinct(), "month", "left_semi"))
        merged = F.when(F.count("*") == 1, F.first("customers")).otherwise(F.hll_union_agg("customers"))
        # Cut off from the folders that are about to be replaced.
        fresh = reliable_checkpoint(all_days.groupBy("day", "month").agg(merged.alias("customers")))
    by_month = fresh.repartition("month").select("day", "customers", "month")
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target)


def active_customers(spark: SparkSession, target: str, periods: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """For every day, the estimated distinct customers of the last ``periods`` days, from the stored summaries alone.

    Summaries of 2, 4, 8 and more days are merged from two of half the length. Overlaps don't count twice,
    so any period is covered by two of these, one from either end: eight merges a day do for a whole year.
    """
    stored = spark.read.schema(SUMMARIES).parquet(target).select("day", "customers")
    reach = stored.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    days = reach.select(F.explode(F.sequence("a", "b")).alias("day")).join(stored, "day", "left")
    # One row per calendar day, so a single ordered window is small.
    order = Window.orderBy("day")

    def merged(column: str, days_before: int):
        earlier = F.lag(column, days_before).over(order)
        return F.coalesce(F.hll_union(column, earlier), column, earlier)

    days = days.withColumnRenamed("customers", "last_1")
    length = 1
    while 2 * length <= max(periods):
        days = days.withColumn(f"last_{2 * length}", merged(f"last_{length}", length))
        length *= 2
    estimates = []
    for period in periods:
        length = 1 << period.bit_length() - 1
        days = days.withColumn(f"period_{period}", merged(f"last_{length}", period - length))
        estimates.append(F.coalesce(F.hll_sketch_estimate(f"period_{period}"), F.lit(0)).alias(f"customers_{period}"))
    return days.select("day", *estimates)


def customer_retention(payments: DataFrame) -> DataFrame:
    """How many customers who first paid in one month pay again in each later month, and how much.

    Every cohort has a row for each month up to the latest one of any customer, also where nobody came back.
    """
    paid = payments.select(customer_key().alias("customer"), month_start("payment_date").alias("month"), "amount").where("customer is not null and month is not null")
    # One row per customer and month from here on.
    monthly = paid.groupBy("customer", "month").agg(F.sum("amount").alias("spend"))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer")))
    found = reliable_checkpoint(monthly.groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("spend").alias("spend")))
    last = found.agg(F.max("month").alias("last"))  # one row
    cohorts = found.where("cohort = month").select("cohort", F.col("active").alias("cohort_size"))
    months = cohorts.join(F.broadcast(last)).select("cohort", "cohort_size", F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month"))
    active = F.coalesce("active", F.lit(0))
    return months.join(found, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size", active.alias("active"),
        ratio(active, "cohort_size").alias("retention"), money(F.coalesce("spend", F.lit(0))).alias("spend"))
