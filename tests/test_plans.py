"""Physical-plan properties that matter at scale: pushdown, pruning, join and aggregate kinds."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shoplens.plans import  filters, reports, text


def plan_of(df, mode=None) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode) if mode else df.explain()
    return buf.getvalue()


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(filters.filter_period(spark, sf001), "formatted")
    assert "PushedFilters: [IsNotNull(date_order), GreaterThanOrEqual(date_order," in plan
    assert "LessThan(date_order," in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(reports.total_sales(spark, sf001), "formatted")
    line_scan = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema: struct<id:bigint,product_id")]
    assert line_scan, plan
    assert "full_product_name" not in line_scan[0] and "down_payment_details" not in line_scan[0]


def test_copies_collapse_before_the_join_shuffle(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(reports.sales_by_warehouse(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    lines = plan.splitlines()
    order_shuffles = [ln for ln in lines if re.search(r"Exchange hashpartitioning\(order_id#\d+L, \d+\)", ln)]
    assert len(order_shuffles) == 2, plan
    assert "SortMergeJoin [order_id" in plan
    # The whole-row distinct aggregates partially before its own exchange.
    partial = [i for i, ln in enumerate(lines) if "HashAggregate(keys=[id#" in ln]
    assert len(partial) >= 2, plan


def test_products_are_filtered_before_copies_collapse(spark, sf001):
    plan = plan_of(reports.total_sales(spark, sf001))
    below = plan[plan.index("partial_first(price_subtotal"):]
    assert "LeftSemi" in below and "= lighting" in below


def test_unused_measures_are_not_read(spark, sf001):
    plan = plan_of(reports.rank_top_n(spark, sf001))
    assert "price_subtotal" in plan and "total_cost" not in plan and "qty" not in plan


@pytest.mark.parametrize("job", [reports.top_n_per_category, text.conversation_context])
def test_per_group_limits_cut_before_the_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    # One limit before the exchange (partial) and one after it (final).
    assert plan.count("WindowGroupLimit") >= 2, plan
