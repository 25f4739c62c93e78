"""Partition a key space into contiguous ranges (blocks) with similar numbers of keys.

Unlike with ``repartitionByRange``, the bounds are known and fixed. Callers can therefore determine
which blocks an interval overlaps, and row assignment is deterministic across task retries.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks vary in size and are hash-partitioned, so use many per partition to reduce skew.
_BLOCKS_PER_PARTITION = 16


@dataclass(frozen=True)
class RangeBlocks:
    """Range boundaries: block ``i`` starts at ``bounds[i - 1]``; block 0 holds all smaller keys."""

    bounds: list
    key_type: str

    @classmethod
    def over(cls, keys: DataFrame) -> RangeBlocks:
        """Sample bounds from a single integer or string column. They only affect load balancing."""
        key = keys[0]
        num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample = (
            keys.dropna()
            .orderBy(F.xxhash64(key))
            .take(_BLOCKS_PER_PARTITION * num_partitions)
        )
        return cls(sorted({row[0] for row in sample}), keys.dtypes[0][1])

    def number(self, key: Column) -> Column:
        """Return the block index of a key using binary search. Strings are compared bytewise."""
        comparison_type = "binary" if self.key_type == "string" else self.key_type
        bounds = F.from_json(F.lit(json.dumps(self.bounds)), f"array<{self.key_type}>")
        bounds = bounds.cast(f"array<{comparison_type}>")
        steps = [1 << bit for bit in range(len(self.bounds).bit_length(), -1, -1)]

        def advance(index: Column, step: Column) -> Column:
            can_advance = F.get(bounds, index + step - 1) <= key.cast(comparison_type)
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)
