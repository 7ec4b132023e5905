"""Generation of a firewall blocklist from cases, and evaluation of its impact on traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    format_string,
    least,
    lit,
    nullif,
    sequence,
    shiftright,
    substring_index,
)

from flowguard.detection.rules import EXFILTRATION, FLOOD, PORT_SCAN
from flowguard.functions.addresses import ipv4_number, format_ipv4, is_internal, is_ipv4
from flowguard.functions.numbers import shift_left, shift_right
from flowguard.operators.lookup import Lookup
from flowguard.schema import ATTACK_LABELS, NORMAL_LABEL
from flowguard.storage.workspace import materialize

_ADDRESSES_PER_ROW = 4096


def find_malicious_ips(cases: DataFrame, flows: DataFrame) -> DataFrame:
    """Return each valid external ``ip`` that is a scan or flood source or an exfiltration destination."""
    anomaly_type = col("anomaly_type")
    cases = materialize(cases)
    floods = Lookup(cases.filter(anomaly_type == FLOOD.name).select(*FLOOD.keys))
    return (
        floods.join(flows, FLOOD.keys, "semi", nulls_match=True)
        .select(col("src_ip").alias("ip"))
        .union(cases.filter(anomaly_type == PORT_SCAN.name).select("src_ip"))
        .union(cases.filter(anomaly_type == EXFILTRATION.name).select("dst_ip"))
        .distinct()
        .filter(is_ipv4("ip") & ~is_internal("ip"))
    )


def collapse_to_cidrs(addresses: DataFrame) -> DataFrame:
    """Collapse distinct ``ip`` values into the minimal set of CIDR blocks that covers them exactly.

    A block is kept if it is fully populated and its sibling block is not. Each row holds the
    ``cidr`` and its number of ``addresses``.
    """
    host_bits = col("host_bits")
    prefix = col("prefix")
    block_size = shift_left(lit(1), host_bits)
    cidr = format_string(
        "%s/%d", format_ipv4(shift_left(prefix, host_bits)), 32 - host_bits
    )
    return (
        addresses.select(ipv4_number("ip").alias("number"))
        .withColumn("host_bits", explode(sequence(lit(0), lit(32))))
        .groupBy(host_bits, shift_right("number", host_bits).alias("prefix"))
        .count()
        .filter(col("count") == block_size)
        .groupBy(host_bits, shiftright(prefix, 1))
        .agg(F.min(prefix).alias("prefix"), count("*").alias("full_halves"))
        .filter("full_halves = 1")
        .select(cidr.alias("cidr"), block_size.alias("addresses"))
    )


def write_blocklist(addresses: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with text files of collapsed CIDRs, one per line, and return the CIDRs."""
    cidrs = materialize(collapse_to_cidrs(addresses))
    cidrs.select("cidr").write.mode("overwrite").text(output_dir)
    return cidrs


def count_blocked_traffic(cidrs: DataFrame, records: DataFrame) -> DataFrame:
    """Count the total, attack and normal records to or from each of the disjoint CIDR blocks."""
    first_ip = ipv4_number(substring_index("cidr", "/", 1))
    chunk_size = least("addresses", lit(_ADDRESSES_PER_ROW))
    chunk_start = col("part")
    last_ip = first_ip + col("addresses") - 1
    ip_to_cidr = Lookup(
        cidrs.withColumn("part", explode(sequence(first_ip, last_ip, chunk_size)))
        .withColumn(
            "number", explode(sequence(chunk_start, chunk_start + chunk_size - 1))
        )
        .select(format_ipv4("number").alias("ip"), "cidr")
    )
    for side in ("src", "dst"):
        join_key = {"ip": col(f"{side}_ip")}
        records = ip_to_cidr.join(
            records, join_key, "left", rename={"cidr": side}, costly=side == "dst"
        )
    matched_cidr = explode(array("src", nullif("dst", "src"))).alias("cidr")
    hits = (
        records.select(matched_cidr, "label")
        .dropna(subset="cidr")
        .groupBy("cidr")
        .agg(
            count("*").alias("blocked_records"),
            count_if(col("label").isin(*ATTACK_LABELS)).alias("attack_records"),
            count_if(col("label") == NORMAL_LABEL).alias("normal_records"),
        )
    )
    return cidrs.join(hits, "cidr", "left").fillna(0)
