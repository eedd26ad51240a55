"""Revenue, serving cost and profit per user and month, and the channels that
brought the buyers."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import month_start, utc_date
from cumulus.operators.activity import between_days
from cumulus.operators.reports import classify_patterns
from cumulus.plans.web_activity import END, START
from cumulus.plans.web_analytics import REFERRER_RULES, UNKNOWN
from cumulus.sources.storage import materialize, new_run_dir, read_stored, write_and_read, write_partitions
from cumulus.sources.tables import read_table

PURCHASE_URL = "/checkout/complete"
PRICE, COST_PER_HIT = Decimal("49.00"), Decimal("0.01")
ON_SITE = "On Site"


def _hits(spark: SparkSession, base: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Each hit of the log once, with its UTC date and whether it is a purchase."""
    events = between_days(read_table(spark, base, "web_events"), "event_time", start, end).distinct()
    return events.withColumns({"date": utc_date("event_time"), "purchase": F.coalesce(F.col("url") == PURCHASE_URL, F.lit(False))})


def _amounts(hits: str, purchases: str, price: Decimal, cost: Decimal) -> dict[str, Column]:
    revenue = (F.col(purchases).cast("decimal(18,0)") * F.lit(price)).cast("decimal(18,2)")
    serving = (F.col(hits).cast("decimal(18,0)") * F.lit(cost)).cast("decimal(18,2)")
    return {"revenue": revenue, "cost": serving, "profit": (revenue - serving).cast("decimal(18,2)")}


def user_daily_profit_load(
    spark: SparkSession,
    base: str,
    start: _dt.date = START,
    end: _dt.date = END,
    target: str | None = None,
    price: Decimal = PRICE,
    cost: Decimal = COST_PER_HIT,
) -> DataFrame:
    """Each user's revenue, serving cost and profit per day, and the profit so
    far, one partition per day.

    ``target`` is an existing table to carry on from: profit before ``start`` is
    read from its earlier days, and only the days loaded are replaced.
    """
    days = _hits(spark, base, start, end).where("user_id IS NOT NULL").groupBy("user_id", "date")
    days = days.agg(F.count("*").alias("hits"), F.count_if("purchase").alias("purchases")).withColumns(_amounts("hits", "purchases", price, cost))
    so_far = F.sum("profit").over(Window.partitionBy("user_id").orderBy("date")).cast("decimal(18,2)")
    rows = days.withColumn("profit_so_far", so_far)
    columns = ["user_id", "date", "hits", "purchases", "revenue", "cost", "profit", "profit_so_far"]
    schema = rows.select(*columns).schema
    if target:
        rows.where("false").select(*columns).write.mode("append").partitionBy("date").parquet(target)
        before = read_stored(spark, target, schema).where(F.col("date") < F.lit(start)).groupBy("user_id").agg(F.sum("profit").alias("before"))
        total = F.col("profit_so_far") + F.coalesce("before", F.lit(0).cast("decimal(18,2)"))
        rows = rows.join(before, "user_id", "left").withColumn("profit_so_far", total.cast("decimal(18,2)"))
    target = target or f"{new_run_dir(spark, 'user_daily_profit_load')}/user_daily_profit"
    write_partitions(rows.select(*columns), target, "date", cluster=True)
    return read_stored(spark, target, schema)


def monthly_profit_report(
    spark: SparkSession, base: str, target: str | None = None, price: Decimal = PRICE, cost: Decimal = COST_PER_HIT
) -> DataFrame:
    """Revenue, cost, profit and margin per month, logged-out traffic included;
    written to ``target`` (a new table by default)."""
    users = _hits(spark, base, START, END).groupBy(month_start("date").alias("month_start"), "user_id")
    users = users.agg(F.count("*").alias("hits"), F.count_if("purchase").alias("purchases"))
    logged_out = F.col("user_id").isNull()
    months = users.groupBy("month_start").agg(
        F.sum("hits").alias("hits"),
        F.sum("purchases").alias("purchases"),
        F.sum(F.when(logged_out, F.col("hits"))).alias("out_hits"),
        F.sum(F.when(logged_out, F.col("purchases"))).alias("out_purchases"),
        F.count("user_id").alias("active_users"),
        F.count_if(~logged_out & (F.col("purchases") > 0)).alias("paying_users"),
    )
    calendar = spark.range(1).select(F.explode(F.sequence(F.trunc(F.lit(START), "month"), F.lit(END), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    rows = calendar.join(months, "month_start", "left").fillna(0).withColumns(_amounts("hits", "purchases", price, cost))
    rows = rows.withColumn("logged_out_profit", _amounts("out_hits", "out_purchases", price, cost)["profit"])
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    report = rows.select(
        "month_start", "revenue", "cost", "profit", "logged_out_profit", "active_users", "paying_users",
        ratio("profit", "revenue").alias("margin"), ratio("profit", "active_users").alias("profit_per_active_user"),
    )
    return write_and_read(report, target or f"{new_run_dir(spark, 'monthly_profit_report')}/monthly_profit_report")


def purchase_channel_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Purchases credited to the referrer channels that brought the buyer: to
    the first touch, to the last, and in equal shares to all channels so far.

    The last touch is looked up within the day and then in the last touch of
    each earlier day, so no user's whole history is sorted in one place.
    """
    hits = read_table(spark, base, "web_events").where("user_id IS NOT NULL").distinct()
    channel = F.coalesce(classify_patterns("referrer", REFERRER_RULES), F.lit(UNKNOWN))
    touched = (F.col("referrer") != "") & (channel != ON_SITE)
    hits = hits.select(
        "user_id", "event_time", utc_date("event_time").alias("date"), (F.col("url") == PURCHASE_URL).alias("purchase"),
        F.when(touched, F.struct("event_time", "referrer", channel.alias("channel"))).alias("touch"),
    )
    hits = materialize(hits.where("purchase OR touch IS NOT NULL"))

    today = F.max("touch").over(Window.partitionBy("user_id", "date").orderBy("event_time").rangeBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = hits.groupBy("user_id", "date").agg(F.max("touch").alias("touch")).select("user_id", "date", F.max("touch").over(earlier).alias("earlier"))
    first = hits.where("touch IS NOT NULL").groupBy("user_id", "touch.channel").agg(F.min("touch").alias("touch"))
    first = first.groupBy("user_id").agg(F.sort_array(F.collect_list("touch")).alias("firsts"))

    bought = hits.withColumn("today", today).where("purchase").join(days, ["user_id", "date"]).join(first, "user_id", "left")
    so_far = F.size(F.filter(F.coalesce("firsts", F.array()), lambda t: t["event_time"] <= F.col("event_time")))
    last = F.coalesce("today", "earlier")["channel"]
    # Purchases between two new channels of a user share the same channels.
    bought = bought.groupBy("user_id", so_far.alias("n"), last.alias("last")).agg(F.count("*").alias("purchases")).join(first, "user_id", "left")

    credit = lambda name, first, last, shared: F.struct(
        name.alias("channel"), first.cast("long").alias("first"), last.cast("long").alias("last"), shared.cast("double").alias("shared")
    )
    n, none = F.col("purchases"), F.lit(0)
    each = F.transform(F.slice("firsts", 1, F.col("n")), lambda t, i: credit(t["channel"], F.when(i == 0, n).otherwise(none), none, n / F.col("n")))
    credits = F.when(F.col("n") == 0, F.array(credit(F.lit(UNKNOWN), n, n, n))).otherwise(F.array_append(each, credit(F.col("last"), none, n, none)))
    return bought.select(F.explode(credits).alias("c")).groupBy("c.channel").agg(
        F.sum("c.first").alias("first_touch_purchases"), F.sum("c.last").alias("last_touch_purchases"), F.sum("c.shared").alias("shared_purchases")
    )
