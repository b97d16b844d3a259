"""Active customers estimated from daily summaries against exact counts; all payments are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplens.operators import customers
from shoplens.plans import reports

PAYMENT = "payment_date timestamp_ntz, customer_name string"
FIRST = dt.datetime(2023, 1, 5, 23)


def exact(rows, day, period):
    names = {" ".join(n.split()).lower() for at, n in rows if n and n.strip() and day - dt.timedelta(days=period) < at.date() <= day}
    return len(names)


def test_estimates_follow_parts_and_repeats(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(FIRST + dt.timedelta(days=rng.choice([*range(40), 300, 450])), f"Customer {rng.randrange(9000)}") for _ in range(30_000)]
    rows += [(FIRST + dt.timedelta(days=i), " REGULAR  buyer ".title() if i % 2 else "regular buyer") for i in range(0, 450, 3)] + [(FIRST, None), (FIRST - dt.timedelta(days=9), " ")]
    for part in (rows[:100], rows[100:20_000], rows[15_000:]):
        customers.summarize_days(spark.createDataFrame(part, PAYMENT), scratch_dir)
    found = customers.active_customers(spark, scratch_dir).collect()
    assert [x.day for x in found] == [FIRST.date() + dt.timedelta(days=i) for i in range(451)]
    for x in found[::7] + found[-3:]:
        for period in (7, 30, 365):
            assert x[f"customers_{period}"] == pytest.approx(exact(rows, x.day, period), rel=0.05)


def test_new_day_leaves_other_summaries(spark, scratch_dir):
    def stored():
        return {x.day: bytes(x.customers) for x in spark.read.schema(customers.SUMMARIES).parquet(scratch_dir).collect()}

    rows = [(FIRST + dt.timedelta(days=i % 9), f"c{i}") for i in range(500)]
    customers.summarize_days(spark.createDataFrame(rows, PAYMENT), scratch_dir)
    before = stored()
    customers.summarize_days(spark.createDataFrame([(FIRST + dt.timedelta(days=12), "x")], PAYMENT), scratch_dir)
    after = stored()
    assert len(after) == len(before) + 1 and before.items() <= after.items()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_is_close_to_exact_counts(spark, request, scratch_dir, tables):
    root = request.getfixturevalue(tables)
    found = reports.active_customers(spark, root, scratch_dir).collect()
    rows = [(x.payment_date, x.customer_name) for x in spark.read.parquet(f"{root}/pos_payment.parquet").select("payment_date", "customer_name").collect()]
    for x in found[::211]:
        assert x.customers_365 == pytest.approx(exact(rows, x.day, 365), rel=0.05)
