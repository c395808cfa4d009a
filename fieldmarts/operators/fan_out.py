"""A skew-resistant many-to-many join that balances its output across partitions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many matches per row, splitting a join by input size is sufficient.
MODEST_FAN_OUT = 16
# A join's hash table can't spill, so partitions with more rows than this use a sort-merge join instead.
MAX_HASHED_ROWS = 250_000

_LEAST_ROW_BYTES = 8


def fan_out_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
) -> DataFrame:
    """Join each row to all its matches in `right`, salting hot keys.

    Adaptive query execution splits skewed partitions by input bytes and ignores output size. So for keys
    with more than an average partition's worth of rows in `right`, the left side is salted and the right
    side is replicated for each salt value. There are fewer such keys than shuffle partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    right_count = right.count()
    hot_keys = (
        right.groupBy(key_hash)
        .count()
        .where(F.col("count") > max(right_count / num_partitions, MODEST_FAN_OUT))
    )
    hot_key_hashes = [row[0] for row in hot_keys.collect()]
    if not hot_key_hashes:
        return rows.join(with_hash_join_hint(right, right_count), list(keys), how)
    is_hot_key = key_hash.isin(hot_key_hashes)
    salted_left = rows.where(is_hot_key).withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), F.lit(num_partitions))
    )
    replicated_right = right.where(is_hot_key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    # An explicit partition count stops AQE from coalescing the partitions based on their small input size.
    hot_joined = (
        salted_left.repartition(4 * num_partitions, *keys, "_salt")
        .join(replicated_right, [*keys, "_salt"], how)
        .drop("_salt")
    )
    unsalted_right = with_hash_join_hint(right.where(~is_hot_key), right_count)
    return (
        rows.where(~is_hot_key)
        .join(unsalted_right, list(keys), how)
        .unionByName(hot_joined)
    )


def with_hash_join_hint(side: DataFrame, count: int) -> DataFrame:
    """Add a shuffle hash hint to the smaller join side (at most `count` narrow rows) to avoid sorting the larger one.

    The hint is skipped if Spark might broadcast this side or its partitions might not fit in memory.
    """
    conf = side.sparkSession.conf
    threshold, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)",
        conf.get("spark.sql.autoBroadcastJoinThreshold").lower(),
    ).groups()
    exceeds_broadcast_threshold = count * _LEAST_ROW_BYTES > int(
        threshold
    ) * 1024 ** "bkmgtp".index(unit or "b")
    fits_in_memory = count <= MAX_HASHED_ROWS * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    return (
        side.hint("shuffle_hash")
        if exceeds_broadcast_threshold and fits_in_memory
        else side
    )
