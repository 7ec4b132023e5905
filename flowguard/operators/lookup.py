"""Joins of a large DataFrame to a smaller lookup table whose size isn't known in advance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from flowguard.functions.columns import all_of
from flowguard.functions.numbers import shift_left, total
from flowguard.storage.workspace import materialize

BROADCAST_SETTING = "spark.flowguard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Fraction of rows sampled to detect hot keys. Affects only partitioning, never the result.
_HOT_KEY_SAMPLE_FRACTION = 0.01
# Estimated per-field overhead in a hash table, excluding the field's content.
_FIELD_BYTES = 16
# Maximum 64-bit words (rows) in the broadcast key bitmap; selective for tens of millions of keys.
_BITMAP_WORDS = 2**21
# With three bits set per key, this gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4


class Lookup:
    """A lookup table materialized once to the shared folder, with its size measured on write.

    ``join`` broadcasts the table if it is small enough, which avoids shuffling the large side.
    Otherwise it falls back to a shuffle join with the large side's hot keys salted. For inner and
    semi joins, most unmatched rows are filtered out before that shuffle.

    With ``only``, all rows are materialized (``stored``) but just those matching the predicate are
    measured and joined (``table``). Iterative jobs use this for rows that haven't converged yet.
    """

    def __init__(self, table: DataFrame, only: Column | None = None):
        only = lit(True) if only is None else only
        row_bytes = sum(
            _bytes(table[field.name], field.dataType) for field in table.schema
        )
        observation = Observation()
        self.stored = materialize(
            table.observe(
                observation,
                count_if(only).alias("rows"),
                total(when(only, row_bytes)).alias("bytes"),
            )
        )
        self.table = self.stored.filter(only)
        metrics = observation.get
        self.row_count: int = metrics["rows"]
        broadcast_threshold = table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.fits_in_memory: bool = metrics["bytes"] <= int(broadcast_threshold)

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str] | Mapping[str, Column],
        how: str = "inner",
        *,
        where: Column | None = None,
        nulls_match: bool = False,
        rename: Mapping[str, str] | None = None,
        costly: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, returning their columns and its non-key columns.

        Args:
            on: The table's join keys. Either column names shared with ``rows``, or a mapping from
                each key to the expression over ``rows`` that it must equal.
            how: ``inner``, ``left``, ``semi`` or ``anti``.
            where: An additional join condition.
            nulls_match: Whether to compare keys with null-safe equality.
            rename: New names for the table's non-key columns.
            costly: Whether to materialize ``rows`` before salting, which reads them twice.
        """
        join_keys = on if isinstance(on, Mapping) else {name: col(name) for name in on}
        row_keys = list(join_keys.values())
        table_keys = [col(f"_key_{name}") for name in join_keys]
        aliases = {name: f"_key_{name}" for name in join_keys} | dict(rename or {})
        table = self.table.toDF(
            *(aliases.get(name, name) for name in self.table.columns)
        )

        conditions = [
            left.eqNullSafe(right) if nulls_match else left == right
            for left, right in zip(row_keys, table_keys, strict=True)
        ]
        if where is not None:
            conditions.append(where)
        if self.fits_in_memory:
            table = broadcast(table)
        elif not rows.isStreaming:
            key_types = [self.table.schema[name].dataType for name in join_keys]
            row_hash = xxhash64(
                *(key.try_cast(dtype) for key, dtype in zip(row_keys, key_types))
            )
            table_hash = xxhash64(*table_keys)
            if how in ("inner", "semi"):
                rows = _prefilter_by_bitmap(
                    rows, row_hash, table, table_hash, self.row_count
                )
            if costly:
                rows = materialize(rows)
            rows, table = _salt_hot_keys(rows, row_hash, table, table_hash)
            conditions.append(col("_row_salt") == col("_table_salt"))
        joined = rows.join(table, all_of(conditions), how)
        return joined.drop(
            "_row_salt", "_table_salt", *(aliases[name] for name in join_keys)
        )

    def possible_matches(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return all rows whose key is in the table (null-safe), plus a few false positives.

        Only a bitmap of the keys passes through the driver, never the table. This suits jobs that
        run a lookup per batch, where table broadcasts would add up to the size of the input.
        """
        row_hash = xxhash64(
            *(col(key).try_cast(self.table.schema[key].dataType) for key in on)
        )
        return _prefilter_by_bitmap(
            rows, row_hash, self.table, xxhash64(*on), self.row_count
        )


def _bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes in a broadcast hash table."""
    if isinstance(kind, StructType):
        return sum(_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, StringType | BinaryType | ArrayType | MapType):
        return zeroifnull(octet_length(value.cast("string"))) + _FIELD_BYTES
    return lit(_FIELD_BYTES)


def _prefilter_by_bitmap(
    rows: DataFrame,
    row_hash: Column,
    table: DataFrame,
    table_hash: Column,
    table_row_count: int,
) -> DataFrame:
    """Filter rows with a size-capped Bloom filter of the table's keys; no false negatives."""
    num_words = min(table_row_count // _KEYS_PER_WORD + 1, _BITMAP_WORDS)

    def word_index(key_hash: Column) -> Column:
        return pmod(shiftright(key_hash, 18), num_words)

    def bit_mask(key_hash: Column) -> Column:
        positions = (
            pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
        )
        first, second, third = (shift_left(lit(1), position) for position in positions)
        return first.bitwiseOR(second).bitwiseOR(third)

    bitmap = (
        table.groupBy(word_index(table_hash))
        .agg(bit_or(bit_mask(table_hash)))
        .toDF("_word", "_bits")
    )
    mask = bit_mask(row_hash)
    is_set = (word_index(row_hash) == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bitmap), is_set, "semi")


def _salt_hot_keys(
    rows: DataFrame, row_hash: Column, table: DataFrame, table_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key in proportion to its row count and replicate its table rows per salt.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions and they are safe to broadcast. Salts are derived from the input partition ID,
    which spreads even identical rows and is stable across task retries.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.select(row_hash.alias("_hot_key")).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    key_counts = materialize(sample.groupBy("_hot_key").count())
    avg_partition_rows = max(
        1.0, key_counts.agg(total("count")).first()[0] / num_partitions
    )
    hot_keys = key_counts.filter(col("count") > avg_partition_rows).select(
        "_hot_key", ceil(col("count") / avg_partition_rows).cast("int").alias("_ways")
    )

    def with_salt(
        df: DataFrame, key_hash: Column, salt_col: str, salt: Column
    ) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
        return joined.withColumn(salt_col, salt).drop("_hot_key", "_ways")

    num_salts = coalesce("_ways", lit(1))
    return (
        with_salt(rows, row_hash, "_row_salt", spark_partition_id() % num_salts),
        with_salt(
            table, table_hash, "_table_salt", explode(sequence(lit(0), num_salts - 1))
        ),
    )
