"""Skew-aware joins against a lookup table with one row per key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# Maximum number of rows to broadcast: about 10 MB for a narrow table.
BROADCAST_ROWS = 100_000
# Maximum size of a broadcast Bloom filter, in 64-bit words.
FILTER_WORDS = 1 << 21


class Lookup:
    """A narrow, materialized lookup table with one row per key and a known row count.

    Spark's built-in skew join optimization is not enough here: by default it is skipped when the
    result is then grouped by the join key, as it usually is. ``weight`` names the column holding
    each key's frequency, and only :meth:`attach` needs it.
    """

    def __init__(
        self, table: DataFrame, key: Sequence[str], weight: str | None = None
    ) -> None:
        observation = Observation()
        self.table = materialize(table.observe(observation, F.expr("count(*) AS rows")))
        self._key = list(key)
        self._weight = weight or key[0]
        self.size: int = observation.get["rows"]

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self.size <= BROADCAST_ROWS

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join ``rows`` with the lookup table.

        A small table is broadcast in full. For a larger one, only the most frequent keys are
        broadcast. The remaining keys, none of which can be hot, use a shuffle join.
        """
        table, key = self.table, self._key
        if self.is_small:
            return rows.join(F.broadcast(table), key, "left")
        by_weight = table.orderBy(F.desc(self._weight), *key)
        hot_lookup = F.broadcast(materialize(by_weight.limit(BROADCAST_ROWS)))
        shuffle_joined = rows.join(hot_lookup, key, "left_anti").join(
            table, key, "left"
        )
        return rows.join(hot_lookup, key).unionByName(shuffle_joined)

    def fetch(self, rows: DataFrame) -> DataFrame:
        """Inner-join the table to ``rows`` with distinct keys, shuffling few unmatched rows."""
        if self.is_small:
            joined = rows.join(F.broadcast(self.table), self._key)
        else:
            joined = self.sieve(rows).join(self.table, self._key)
        columns = dict.fromkeys([*rows.columns, *self.table.columns])
        return joined.select(*(f"`{name}`" for name in columns))

    def sieve(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` to the table's keys without a shuffle, allowing false positives.

        Use this before a selective join on many or wide rows. A large table is approximated by a
        Bloom filter with a false positive rate of about 0.5%, which rises beyond 8 million keys.
        """
        if self.is_small:
            return rows.join(
                F.broadcast(self.table.select(*self._key)), self._key, "left_semi"
            )
        key_hash = F.xxhash64(*self._key)
        word_index = F.shiftrightunsigned(key_hash, 24) % min(
            self.size // 4 + 1, FILTER_WORDS
        )
        bit_offsets = (
            F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
        )
        bit_masks = (
            F.call_function("shiftleft", F.expr("1L"), offset) for offset in bit_offsets
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
        bloom = self.table.groupBy(word_index.alias("bloom_word")).agg(
            F.bit_or(mask).alias("bloom_bits")
        )
        might_contain = (bloom["bloom_word"] == word_index) & (
            bloom["bloom_bits"].bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(bloom), might_contain, "left_semi")
