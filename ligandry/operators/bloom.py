"""A Spark SQL Bloom filter that drops unmatched rows before a join's shuffle.

This is a split-block filter (Putze, Sanders and Singler 2007): a key's hash selects one block, and
one bit in each of that block's words. Blocks are stored as table rows, so the filter is built with
one aggregation and probed with one broadcast join.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ligandry.session import materialize

# Cap the bit array at 32 MB regardless of the number of keys.
MAX_BLOCKS = (1 << 19) - 1

_WORD_COLUMNS = [f"bloom_word{i}" for i in range(8)]
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    """Key membership filter with no false negatives and few false positives.

    The false positive rate is at most about 1 in 1,000 up to 16 million keys, and 1 in 30 at 33
    million. Beyond that, the filter remains correct but becomes less selective.
    """

    blocks: DataFrame
    n_blocks: int
    key: StructType

    @classmethod
    def of(cls, keys: DataFrame) -> "BloomFilter":
        """Build a filter on all columns of ``keys``, which is scanned twice and may have duplicates."""
        # An odd block count makes the block index depend on all bits of the hash.
        n_blocks = min(keys.count() // _KEYS_PER_BLOCK | 1, MAX_BLOCKS)
        block, bits = _hash_to_block_and_bits(keys.schema, n_blocks)
        words = [F.bit_or(bit).alias(word) for word, bit in zip(_WORD_COLUMNS, bits)]
        blocks = materialize(keys.groupBy(block.alias("bloom_block")).agg(*words))
        return cls(blocks, n_blocks, keys.schema)

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._ask(df, "semi")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._ask(df, "anti")

    def _ask(self, df: DataFrame, how: str) -> DataFrame:
        block, bits = _hash_to_block_and_bits(self.key, self.n_blocks)
        bit_checks = [
            F.col(word).bitwiseAND(bit) != 0 for word, bit in zip(_WORD_COLUMNS, bits)
        ]
        might_contain = reduce(and_, bit_checks, block == F.col("bloom_block"))
        return df.join(F.broadcast(self.blocks), might_contain, how)


def _hash_to_block_and_bits(
    key_schema: StructType, n_blocks: int
) -> tuple[Column, list[Column]]:
    # Equal numbers of different widths hash differently, so cast both sides to the filter's types.
    key_hash = F.xxhash64(
        *[F.col(field.name).try_cast(field.dataType) for field in key_schema]
    )
    positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORD_COLUMNS))
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]
    return F.pmod(key_hash, F.lit(n_blocks)), bits
