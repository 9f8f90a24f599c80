"""Multi-level shuffle routing from many document blocks to as many hash shards.

If every block sent a row directly to every shard, the row count would be quadratic in corpus size.
Instead, each sender writes to at most ``fan_out`` intermediate buckets (*stops*). Each stop combines
the rows from about as many senders and forwards the result. Each level replaces one digit of the
stop ID with that of the target shard, so the last stop is the shard itself. This limits skew: a hot
key present in every block puts no more load on its shard than on any earlier stop.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FAN_OUT = 256


@dataclass(frozen=True)
class Routes:
    fan_out: int
    levels: int

    @classmethod
    def to(cls, min_shards: int, max_fan_out: int = MAX_FAN_OUT) -> "Routes":
        """Build routes that reach at least ``min_shards`` shards in the fewest levels."""
        if max_fan_out < 2:
            raise ValueError("the fan-out must be 2 or more")
        levels = next(n for n in count(1) if max_fan_out**n >= min_shards)
        return cls(next(n for n in count(1) if n**levels >= min_shards), levels)

    @property
    def shards(self) -> int:
        return self.fan_out**self.levels

    def start(self, block_id_col: str) -> Column:
        """Return each block's initial stop by hashing its ID."""
        return F.pmod(F.xxhash64(block_id_col), F.lit(self.shards))

    def next_stops(self, stop: int, level: int, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned key ``hashes`` to their next stop after ``stop``, preserving their order."""
        shard_ids = ((hashes >> 32) * self.shards >> 32).view(np.int64)
        stride = self.fan_out ** (self.levels - 1 - level)
        return (
            stop
            + (shard_ids // stride % self.fan_out - stop // stride % self.fan_out)
            * stride
        )
