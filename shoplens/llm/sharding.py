"""Consistent placement of documents on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slots in the table: a prime, at least a hundred times the number of shards keeps shards
# within about one percent of each other.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard index that owns each slot.

    Every shard ranks all slots in an order of its own (offset and step from its name), and
    the shards take turns claiming their best free slot. A shard that joins or leaves changes
    few slots besides its own. The work depends on the parameters only, never on the data.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, one at least")
    if len(shards) > size or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("size must be a prime no smaller than the number of shards")
    digests = [int(hashlib.sha256(name.encode()).hexdigest(), 16) for name in shards]
    next_slot = [d % size for d in digests]
    steps = [d // size % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[next_slot[shard]] >= 0:
            next_slot[shard] = (next_slot[shard] + steps[shard]) % size
        owner[next_slot[shard]] = shard
    return owner


def _key_hash(docs: DataFrame, key: str) -> Column:
    hashable = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    return F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*hashable))


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, without a shuffle.

    Equal keys share a shard. Rows without a key are spread by the hash of the whole row, so
    many of them never pile up. Existing columns named slot or shard are replaced. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    rows = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))]
    table = spark.createDataFrame(rows, "slot long, shard string")  # bounded by size
    placed = docs.withColumn("slot", F.pmod(_key_hash(docs, key), F.lit(size)))
    return placed.drop("shard").join(F.broadcast(table), "slot")


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder per shard, each in about ``files_per_shard`` files dealt by slot."""
    n = sharded.select("shard").distinct().count() * files_per_shard
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    sharded.repartition(max(n, 1), "shard", part).write.partitionBy("shard").parquet(path)
