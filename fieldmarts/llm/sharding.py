"""Uniform random shuffling of all rows into shards of exact sizes.

Based on Gustedt, "Efficient sampling of random permutations" (2008).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmarts.llm.columns import named_struct
from fieldmarts.llm.frames import with_group_index, unique_column_name
from fieldmarts.llm.shipping import ship_package
from fieldmarts.operators.sampling import SEED, lot

# A source block that exceeds its intended row count by more than this factor contains a hot key.
OVERSIZED_BLOCK_FACTOR = 2


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = SEED,
    rows_per_block: int = 250_000,
    min_blocks: int = 256,
) -> DataFrame:
    """Assign each row a random `shard` and a consecutive `slot` within it. Shard sizes differ by at most one row.

    Rows are bucketed into source blocks, and each shard consists of target blocks. The `CommunicationMatrix`
    specifies exactly how many rows each source sends to each target. Each source permutes its rows and
    distributes them by those counts, then each target permutes the rows it received. No task sorts a whole shard.

    Blocks and permutations depend on the `key` columns and the seed, never on file layout or partitioning, so
    task retries and reruns are deterministic. Null keys are treated as ordinary values. Any number of rows may
    share a key, including duplicate rows, and they are shuffled like all others. Texts are not truncated, and
    empty input gives empty output.

    Other columns pass through, but existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    position_col, target_col = (
        unique_column_name(df, name) for name in ("_place", "_target")
    )
    num_blocks = max(min_blocks, math.ceil(df.count() / rows_per_block))
    with_source, source_sizes = _assign_source_blocks(
        df, position_col, lot(F.struct(*key), seed), num_blocks, rows_per_block
    )

    blocks_per_shard = math.ceil(num_blocks / num_shards)
    target_sizes = np.array(
        [
            _even_split_sizes(size, blocks_per_shard)
            for size in _even_split_sizes(source_sizes.sum(), num_shards)
        ]
    )
    slot_offsets = ",".join(
        map(str, (target_sizes.cumsum(axis=1) - target_sizes).ravel())
    )
    matrix = CommunicationMatrix(source_sizes, target_sizes.ravel(), seed)

    window = Window.partitionBy(target_col).orderBy(
        lot(position_col, seed + 1), position_col
    )
    shard_columns = {
        "shard": F.floor(F.col(target_col) / blocks_per_shard).cast("int"),
        "slot": F.split(F.lit(slot_offsets), ",").cast("array<long>")[F.col(target_col)]
        + F.row_number().over(window)
        - 1,
    }
    with_target = with_source.withColumn(
        target_col,
        matrix.target_of(F.col(position_col)["source"], F.col(position_col)["rank"]),
    )
    return with_target.withColumns(shard_columns).drop(position_col, target_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by `shard` to a new directory. Reading files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


@dataclass(frozen=True)
class CommunicationMatrix:
    """The number of rows that a uniform random permutation moves from each source block to each target block.

    The full matrix is never materialised. The first half of the sources samples its share of the targets'
    capacity, the second half gets the rest, and each half is split recursively. Every draw has its own seed,
    so tasks that compute different matrix rows agree on the draws they share.
    """

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        low = 0
        high = len(self.source_sizes)
        capacity = self.target_sizes
        while high - low > 1:
            middle = (low + high) // 2
            drawn = draw_hypergeometric(
                self._random(low, high), capacity, self.source_sizes[low:middle].sum()
            )
            low, high, capacity = (
                (low, middle, drawn)
                if source < middle
                else (middle, high, capacity - drawn)
            )
        return capacity

    def targets(self, source: int) -> np.ndarray:
        """Return a randomly permuted target for each row of a source block, with counts matching the matrix."""
        sorted_targets = np.repeat(
            np.arange(len(self.target_sizes), dtype=np.int32), self.row(source)
        )
        return self._random(source, source + 1).permutation(sorted_targets)

    def target_of(self, source: Column, rank: Column) -> Column:
        """Return the target block of the row at `rank` in `source`. Fastest if each source's rows are contiguous."""
        ship_package()

        @F.arrow_udf("int")
        def assign_targets(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            cached_targets = lru_cache(maxsize=2)(self.targets)
            for columns in batches:
                sources, ranks = (column.to_numpy() for column in columns)
                targets = np.empty(len(sources), np.int32)
                for block in np.unique(sources):
                    in_block = sources == block
                    targets[in_block] = cached_targets(block)[ranks[in_block]]
                yield pa.array(targets)

        return assign_targets(source, rank)

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, low, high])


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, num_draws: int
) -> np.ndarray:
    """Return per-category counts for `num_draws` items sampled without replacement from the `population` counts.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This uses Bernoulli sampling to
    get a uniform subset of roughly the right size. If the subset is too large, sampling continues within it;
    otherwise it is accepted and sampling continues on the remainder.
    """
    accepted = np.zeros_like(population)
    while num_draws:
        sample = rng.binomial(population, num_draws / population.sum())
        if sample.sum() > num_draws:
            population = sample
        else:
            accepted = accepted + sample
            population = population - sample
            num_draws = num_draws - sample.sum()
    return accepted


def _assign_source_blocks(
    df: DataFrame,
    position_col: str,
    key_hash: Column,
    num_blocks: int,
    rows_per_block: int,
) -> tuple[DataFrame, np.ndarray]:
    """Add a (source, rank) struct as `position_col` based on `key_hash`, and also return the block sizes.

    To handle skew, rows of oversized blocks are instead numbered in slices and fill overflow blocks in that order.
    """
    source = F.pmod(key_hash, F.lit(num_blocks))
    content_hash = _content_hash(df)
    sizes = np.zeros(num_blocks, np.int64)
    for block, size in df.groupBy(source).count().collect():
        sizes[block] = size
    oversized = np.flatnonzero(sizes > OVERSIZED_BLOCK_FACTOR * rows_per_block)
    is_oversized = source.isin(oversized.tolist())
    rank = (
        F.row_number().over(Window.partitionBy(source).orderBy(key_hash, content_hash))
        - 1
    )
    assigned = df.where(~is_oversized).withColumn(
        position_col, named_struct(source=source, rank=rank.cast("long"))
    )
    if not len(oversized):
        return assigned, sizes

    skewed = df.where(is_oversized).select(
        F.struct("*").alias("row"), key_hash.alias("lot"), content_hash.alias("content")
    )
    indexed = with_group_index(skewed, ["lot", "content"])
    index = F.col("number")
    overflow_position = named_struct(
        source=num_blocks + F.floor(index / rows_per_block), rank=index % rows_per_block
    )
    full_blocks, remainder = divmod(sizes[oversized].sum(), rows_per_block)
    sizes[oversized] = 0
    sizes = np.concatenate([sizes, np.full(full_blocks, rows_per_block), [remainder]])
    return assigned.union(indexed.select("row.*", overflow_position)), sizes


def _content_hash(df: DataFrame) -> Column:
    """Hash all columns as a deterministic tie-breaker for rows with equal keys.

    If ties depended on arrival order, a task retry could drop one row and duplicate another.
    """
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        hash_inputs += [
            column.isNull(),
            column.cast("string") if re.search("map<|variant", dtype) else column,
        ]
    return F.xxhash64(*hash_inputs)


def _even_split_sizes(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
