"""Flow exports for external analysts, with prefix-preserving IP pseudonymization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    lpad,
    sequence,
    sha2,
)

from flowguard.functions.addresses import ipv4_number, format_ipv4, is_internal
from flowguard.operators.lookup import Lookup
from flowguard.schema import FLOW_COLUMNS
from flowguard.storage.workspace import temporary_steps
from flowguard.storage.writers import write_parquet


@temporary_steps()
def export_pseudonymized(flows: DataFrame, output_dir: str, secret: str) -> DataFrame:
    """Overwrite ``output_dir`` with the pseudonymized flows and return the written table.

    Adds ``is_internal_src`` and ``is_internal_dst``, which cannot be derived from the pseudonyms.
    Pseudonyms are computed once per distinct address, and the lookup table is deleted from the
    shared directory afterwards.
    """
    if not secret:
        raise ValueError("without a secret, anybody could undo the pseudonyms")
    addresses = (
        flows.select(explode(array("src_ip", "dst_ip")).alias("ip")).dropna().distinct()
    )
    pseudonyms = Lookup(with_pseudonyms(addresses, secret))
    result = flows.select(*FLOW_COLUMNS)
    for side in ("src", "dst"):
        ip_col = f"{side}_ip"
        result = pseudonyms.join(
            result, {"ip": col(ip_col)}, "left", costly=side == "dst"
        )
        internal_flag = {f"is_internal_{side}": is_internal(ip_col).cast("int")}
        result = result.withColumns(internal_flag | {ip_col: col("pseudonym")}).drop(
            "pseudonym"
        )
    return write_parquet(result, output_dir)


def with_pseudonyms(addresses: DataFrame, secret: str) -> DataFrame:
    """Map each ``ip`` to a deterministic ``pseudonym`` keyed by the secret (based on Xu et al.).

    Whether an IPv4 bit is flipped depends on the higher-order bits, so two addresses have the same
    common prefix length as their pseudonyms. Non-IPv4 values are replaced with a keyed hash.
    """
    ip_number = col("number")

    def keyed_hash(separator: str, text: Column) -> Column:
        return sha2(concat(lit(secret + separator), text), 256)

    def append_mask_bit(acc: Column, prefix_len: Column) -> Column:
        high_bit_set = (
            keyed_hash(":", left(lpad(F.bin(ip_number), 32, "0"), prefix_len)) >= "8"
        )
        return 2 * acc + high_bit_set.cast("bigint")

    mask = aggregate(sequence(lit(0), lit(31)), lit(0).cast("bigint"), append_mask_bit)
    pseudonym = coalesce(format_ipv4("flipped"), keyed_hash("#", col("ip")))
    return (
        addresses.withColumn("number", ipv4_number("ip"))
        .withColumn("flipped", ip_number.bitwiseXOR(mask))
        .select("ip", pseudonym.alias("pseudonym"))
    )
