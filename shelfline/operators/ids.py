"""Surrogate key generation without a database sequence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# New rows are hashed into this many buckets, each numbered independently. Changing this value
# changes the ids that a rerun assigns.
NUM_ID_BUCKETS = 1 << 16
# New ids start above those a database sequence assigned to deleted rows, which logs still
# reference, and at the beginning of an unused range of at least 2 ** 48 values.
ID_FLOOR = 1 << 40
ID_RANGE_BITS = 48


def get_used_ids(table: DataFrame, **children: DataFrame) -> DataFrame:
    """Return the ids in ``table`` and in each child's named foreign key, including orphans."""
    ids = table.select("id")
    for foreign_key, child_df in children.items():
        ids = ids.union(child_df.select(foreign_key))
    return ids


def assign_ids(df: DataFrame, key: list[str], last_id: int) -> DataFrame:
    """Fill null ``id`` values with new ids above ``last_id``. ``df`` must be unique by ``key``.

    The ids are unique by construction, whereas 64-bit hashes of billions of keys could collide.
    They depend on the keys and ``last_id``, never on row order or partitioning.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(NUM_ID_BUCKETS))
    row_num = F.row_number().over(
        Window.partitionBy(bucket).orderBy(F.col("id").isNotNull(), *key)
    )
    new_id = F.lit(last_id) + (row_num.cast("bigint") - 1) * NUM_ID_BUCKETS + bucket + 1
    return df.withColumn("id", F.coalesce("id", new_id))


def is_assigned_after(last_id: int) -> Column:
    """Return a predicate matching the ids that ``assign_ids`` generated after ``last_id``."""
    return (F.col("id") > last_id) & (F.col("id") <= last_id + (1 << ID_RANGE_BITS))


def find_last_id_before_free_range(used_ids: DataFrame) -> int:
    """Return the highest id, at least ``ID_FLOOR``, with a free range before the 64-bit limit."""
    range_max_ids = (
        used_ids.filter("id >= 0")
        .groupBy(F.shiftright("id", ID_RANGE_BITS))
        .agg(F.greatest(F.max("id"), F.lit(ID_FLOOR)))
    )
    # Safe to collect: there are only 2 ** 16 ranges.
    max_ids = {0: ID_FLOOR} | dict(range_max_ids.collect())
    blocked_ranges = max_ids.keys() | {1 << (63 - ID_RANGE_BITS)}
    candidates = [
        max_id for index, max_id in max_ids.items() if index + 1 not in blocked_ranges
    ]
    if not candidates:
        raise ValueError("the ids in use are scattered over the whole 64-bit range")
    return max(candidates)
