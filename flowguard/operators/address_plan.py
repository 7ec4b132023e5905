"""Match IPv4 addresses to nested CIDR ranges using only equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    substring_index,
    when,
)

from flowguard.functions.addresses import ipv4_number, is_cidr
from flowguard.functions.numbers import shift_left, shift_right
from flowguard.operators.lookup import Lookup
from flowguard.operators.projection import with_column_once

_PREFIX_LENGTHS = (32, 28, 24, 16, 8)


def _block(address: Column, prefix_length: Column) -> Column:
    """Return the address prefix with a leading 1 bit, so different prefix lengths never collide."""
    return shift_right(address + 2**32, 32 - prefix_length)


class AddressPlan:
    """Resolves addresses to networks by longest prefix match, breaking ties by smallest network id.

    Each range is expanded into at most 256 blocks by rounding its prefix length up to one of five
    fixed lengths, and each block keeps its best match. An address then takes five lookups regardless
    of the number of ranges. Malformed ranges and addresses match nothing; host bits are ignored.
    """

    def __init__(self, networks: DataFrame, attribute: str):
        ranges = networks.filter(is_cidr("cidr")).select(
            ipv4_number(substring_index("cidr", "/", 1)).alias("address"),
            substring_index("cidr", "/", -1).try_cast("int").alias("length"),
            "network_id",
            attribute,
        )
        prefix_length = col("length")
        block_length = least(
            *(when(prefix_length <= bits, bits) for bits in _PREFIX_LENGTHS)
        )
        prefix = _block(col("address"), prefix_length)
        subnet_bits = block_length - prefix_length
        blocks = sequence(
            shift_left(prefix, subnet_bits), shift_left(prefix + 1, subnet_bits) - 1
        )
        best_match = min_by(struct(attribute), struct(-prefix_length, "network_id"))
        self._attribute = attribute
        self._blocks = Lookup(
            ranges.withColumn("block", explode(blocks))
            .groupBy("block")
            .agg(best_match.alias("network"))
        )

    def attach(self, df: DataFrame, address_col: str, output_col: str) -> DataFrame:
        """Add the matching network's attribute as ``output_col``, or null if no network matches."""
        enriched = with_column_once(df, "_address", ipv4_number(address_col))
        match_cols = [f"_network_{prefix_length}" for prefix_length in _PREFIX_LENGTHS]
        for prefix_length, match_col in zip(_PREFIX_LENGTHS, match_cols, strict=True):
            join_key = {"block": _block(col("_address"), lit(prefix_length))}
            enriched = self._blocks.join(
                enriched, join_key, "left", rename={"network": match_col}, costly=True
            )
        return enriched.select(
            *df.columns, coalesce(*match_cols)[self._attribute].alias(output_col)
        )
