"""Exact order statistics of large columns without sorting or collecting them.

Each wanted rank is found by repeated histograms: the values in the current
range are counted in equal-width bins (one aggregation pass for all ranks
together), the bin holding the rank becomes the next range (bounded by that
bin's own minimum and maximum), and once a bin holds few enough values, or
just one distinct value, those values are collected and the rank is read off.
Bins are monotone in the value, so a value range is exactly a set of bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024
COLLECT_AT_MOST = 5_000


def select_ranks(df: DataFrame, wanted: dict[str, list[int]],
                 ranges: dict[str, tuple[float, float]] | None = None) -> dict[tuple[str, int], float]:
    """Exact ``k``-th smallest (0-based) non-NULL double for each column and rank.

    ``wanted`` maps a column name to ranks ``0 <= k < count``; ``ranges`` may
    give each column's known minimum and maximum, saving one pass. Returns
    ``{(column, k): value}``. Searches that share a value range share one
    histogram, so the first pass costs one histogram per column.
    """
    columns = list(wanted)
    if ranges is None:
        stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(columns)],
                       *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(columns)]).first()
        ranges = {c: (stats[f"lo_{i}"], stats[f"hi_{i}"]) for i, c in enumerate(columns)}
    # Open searches: (column, rank) -> (lo, hi, values below lo)
    open_ = {(c, k): (ranges[c][0], ranges[c][1], 0) for c in columns for k in sorted(set(wanted[c]))}
    found: dict[tuple[str, int], float] = {}
    while open_:
        for key, (lo, hi, _) in list(open_.items()):
            if lo == hi:
                found[key] = lo
                del open_[key]
        if not open_:
            break
        ranges = sorted({(c, lo, hi) for (c, _), (lo, hi, _) in open_.items()})
        index = {r: t for t, r in enumerate(ranges)}
        entries = []
        for t, (c, lo, hi) in enumerate(ranges):
            v = F.col(c).cast("double")
            b = F.least(F.floor((v - F.lit(lo)) / F.lit((hi - lo) / BINS)), F.lit(BINS - 1)).cast("int")
            entries.append(F.when((v >= F.lit(lo)) & (v <= F.lit(hi)),
                                  F.struct(F.lit(t).alias("t"), b.alias("b"), v.alias("v"))))
        hits = df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        hist: dict[int, list] = {}
        for row in (hits.groupBy("e.t", "e.b")
                        .agg(F.count(F.lit(1)).alias("n"), F.min("e.v").alias("lo"), F.max("e.v").alias("hi"))
                        .collect()):
            hist.setdefault(row["t"], []).append((row["b"], row["n"], row["lo"], row["hi"]))
        small = {}
        for key, (lo, hi, below) in list(open_.items()):
            need = key[1] - below
            for _, n, b_lo, b_hi in sorted(hist.get(index[(key[0], lo, hi)], [])):
                if need < n:
                    open_[key] = (b_lo, b_hi, below)
                    if b_lo != b_hi and n <= COLLECT_AT_MOST:
                        small.setdefault((key[0], b_lo, b_hi), []).append(key)
                    break
                need -= n
                below += n
        if small:
            picks = []
            bins = list(small)
            for t, (c, lo, hi) in enumerate(bins):
                v = F.col(c).cast("double")
                picks.append(F.when((v >= F.lit(lo)) & (v <= F.lit(hi)),
                                    F.struct(F.lit(t).alias("t"), v.alias("v"))))
            values: dict[int, list[float]] = {}
            for r in (df.select(F.explode(F.filter(F.array(*picks), lambda e: e.isNotNull())).alias("e"))
                        .select("e.t", "e.v").collect()):
                values.setdefault(r["t"], []).append(r["v"])
            for t, rng in enumerate(bins):
                ordered = sorted(values[t])
                for key in small[rng]:
                    found[key] = ordered[key[1] - open_[key][2]]
                    del open_[key]
    return found
