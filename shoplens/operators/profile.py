"""Profiling and the data behind charts, computed on the executors.

Only fixed-size results reach the driver: a handful of statistics used as
literals (ranges, counts, bandwidth) and the small per-bin histograms of the
exact quantile search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import money, ratio
from shoplens.functions.selection import select_ranks
from shoplens.session import reliable_checkpoint

HISTOGRAM_BINS = 20
DENSITY_POINTS = 200
TOP_N = 10
OTHERS = "Others"
PREVIEW_ROWS = 50


def _quantile_ranks(n: int, p: float) -> tuple[int, int, float]:
    pos = p * (n - 1)
    k = math.floor(pos)
    return k, min(k + 1, n - 1), pos - k


def describe_numeric(df: DataFrame, columns: Sequence[str],
                     probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, linearly interpolated quartiles and max per column.

    One aggregation gives the moments and ranges of every column; quartiles
    are exact, from the order statistics around each position ``p * (n - 1)``
    found by :func:`~shoplens.functions.selection.select_ranks`. The result
    has one row per column.
    """
    spark = df.sparkSession
    stats = df.agg(*[agg(F.col(c).cast("double")).alias(f"{name}_{i}")
                     for i, c in enumerate(columns)
                     for name, agg in (("n", F.count), ("mean", F.avg), ("std", F.stddev_samp),
                                       ("min", F.min), ("max", F.max))]).first()
    wanted = {c: sorted({k for p in probs for k in _quantile_ranks(stats[f"n_{i}"], p)[:2]})
              for i, c in enumerate(columns) if stats[f"n_{i}"]}
    ranges = {c: (stats[f"min_{i}"], stats[f"max_{i}"]) for i, c in enumerate(columns) if c in wanted}
    values = select_ranks(df, wanted, ranges) if wanted else {}
    names = [f"q{int(round(p * 100))}" for p in probs]
    rows = []
    for i, c in enumerate(columns):
        n = stats[f"n_{i}"]
        qs = []
        for p in probs:
            if not n:
                qs.append(None)
                continue
            lo_k, hi_k, frac = _quantile_ranks(n, p)
            lo, hi = values[(c, lo_k)], values[(c, hi_k)]
            qs.append(lo + frac * (hi - lo))
        rows.append((c, n, stats[f"mean_{i}"], stats[f"std_{i}"], stats[f"min_{i}"], *qs, stats[f"max_{i}"]))
    schema = ("column string, count bigint, mean double, std double, min double, "
              + ", ".join(f"{nm} double" for nm in names) + ", max double")
    return spark.createDataFrame(rows, schema)


def histogram(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins over ``[min, max]``; empty bins are 0."""
    v, exact = F.col(column).cast("double"), F.col(column).cast("decimal(28,4)")
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        # Whole-number division of decimals: a value on an edge opens its bin, free of rounding.
        least, most = df.agg(F.min(exact), F.max(exact)).first()
        steps = ((exact - F.lit(least)) * bins).cast("decimal(38,4)")
        spread = F.lit(most - least).cast("decimal(38,4)")
        b = F.least(((steps - steps % spread) / spread).cast("int") + 1, F.lit(bins))
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
                .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                        F.coalesce("count", F.lit(0)).alias("count")))


def density_curve(df: DataFrame, column: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid over the range, Scott's bandwidth.

    Each task reads its rows once and returns one partial sum for each grid point.
    """
    spark = df.sparkSession
    v = F.col(column).cast("double")
    n, s, lo, hi = df.agg(F.count(v), F.stddev_samp(v), F.min(v), F.max(v)).first()
    grid = [lo + j * (hi - lo) / (points - 1) for j in range(points)] if n else []
    if not n or n < 2 or not s:
        rows = [(j, float(g), None) for j, g in enumerate(grid)]
        return spark.createDataFrame(rows, "j int, x double, density double")
    h = s * n ** (-1 / 5)
    centres = np.array(grid)[:, None]

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(points)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), 4096):
                total += np.exp(-0.5 * ((centres - values[i : i + 4096]) / h) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(points, dtype=np.int32)), pa.array(grid), pa.array(total)], ["j", "x", "total"])

    sums = df.where(v.isNotNull()).select(v.alias("v")).mapInArrow(partial_sums, "j int, x double, total double")
    return sums.groupBy("j", "x").agg((F.sum("total") / (n * h * math.sqrt(2 * math.pi))).alias("density"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair over rows where both are present.

    NULL with fewer than two such rows or a constant side. Each row yields its pairs of
    columns, which are summed up per task; an aggregate for each pair side by side would
    be too wide for generated code.
    """
    x, y = F.col("x"), F.col("y")
    cells = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
             for i, a in enumerate(columns) for b in columns[i:]]
    both = df.select(F.inline(F.array(*cells))).select("col_a", "col_b", F.when(y.isNotNull(), x).alias("x"), F.when(x.isNotNull(), y).alias("y"))
    sums = both.groupBy("col_a", "col_b").agg(F.covar_samp(x, y).alias("c"), (F.stddev_samp(x) * F.stddev_samp(y)).alias("den"))
    pair = sums.select("col_a", "col_b", F.when(F.col("den") > 0, F.col("c") / F.col("den")).alias("corr"))
    mirrored = F.when(F.col("col_a") == F.col("col_b"), F.array("col_a")).otherwise(F.array("col_a", "col_b"))
    return (pair.withColumn("side", F.explode(mirrored))
                .select(F.col("side").alias("col_a"),
                        F.when(F.col("side") == F.col("col_a"), F.col("col_b")).otherwise(F.col("col_a")).alias("col_b"), "corr"))


def pivot_matrix(df: DataFrame, row: str | Sequence[str], column: str, value: str, values: Sequence | None = None,
                 agg: str = "sum") -> DataFrame:
    """Reshape ``(row, column, value)`` into one column per ``column`` value.

    Repeated cells are combined with ``agg``. Passing ``values`` fixes the
    output columns and spares Spark a pass to find them.
    """
    grouped = df.groupBy(*([row] if isinstance(row, str) else row))
    grouped = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return grouped.agg(getattr(F, agg)(value))


def chart_series(df: DataFrame, x: F.Column, series: str, y: str, how: str = "sum") -> DataFrame:
    """``(x, series, y)`` chart data: ``y`` summed (stacked bars) or averaged per ``x`` and series."""
    agg = {"sum": lambda c: money(F.sum(c)), "avg": F.avg}[how]
    return df.groupBy(x.alias("x"), F.col(series).alias("series")).agg(agg(y).alias("y"))


def top_n_with_others(df: DataFrame, label: str, value: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest labels by total value plus one ``Others`` row, with shares.

    ``Others`` carries the remaining total and appears only when it is above 0. Only the
    ``n`` labels kept are sorted in one task; the rest is the total less theirs.
    """
    per = df.groupBy(F.col(label).alias("label")).agg(money(F.sum(value)).alias("value"))
    # Read three times: for the largest, for the total and for what is left.
    per = reliable_checkpoint(per.where(F.col("value").isNotNull()))
    top = per.orderBy(F.col("value").desc(), F.col("label").asc()).limit(n)
    everything = per.agg(F.sum("value")).scalar()
    others = top.agg(money(everything - F.sum("value")).alias("value")).where("value > 0")
    folded = top.unionByName(others.withColumn("label", F.lit(OTHERS)))
    total = F.sum("value").over(Window.partitionBy())
    return folded.select("label", "value", ratio(F.col("value") * 100, total).alias("share"))


def result_preview(df: DataFrame, order: Sequence[str], rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` rows as JSON records, with the full row and column counts.

    Only those rows are sorted out and turned into JSON; the count is an aggregate of its own.
    """
    df = reliable_checkpoint(df)  # counted and sorted
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    total = df.agg(F.count(F.lit(1))).scalar()
    head = df.orderBy(*order).limit(rows)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("row_number"), record.alias("record"),
                       total.alias("total_rows"), F.lit(len(df.columns)).alias("total_columns"))
