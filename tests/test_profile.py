"""Profiling and approximation jobs against DuckDB, NumPy and exact counts."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from shoplens.functions.selection import select_ranks
from shoplens.operators import profile as profile_operators


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_select_ranks_with_heavy_ties(spark):
    # Made-up values: one value repeated many times, some spread, a few NULLs.
    values = [5.0] * 3000 + [float(i) for i in range(2000)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "v double")
    clean = sorted(v for v in values if v is not None)
    ranks = [0, 1, 1999, 2000, 2500, 4999]
    got = select_ranks(df, {"v": ranks})
    assert {k: got[("v", k)] for k in ranks} == {k: clean[k] for k in ranks}


def test_pivot_keeps_rows_of_equal_names_apart(spark):
    rows = spark.createDataFrame([(1, "North", 2023, 5), (2, "North", 2023, 7), (1, "North", 2024, 1)], "id int, name string, year int, v int")
    found = profile_operators.pivot_matrix(rows, ["id", "name"], "year", "v", values=[2023, 2024]).collect()
    assert sorted(map(tuple, found)) == [(1, "North", 5, 1), (2, "North", 7, None)]
