"""Suppression of cases that match analyst-defined allow rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    isnotnull,
    left,
    lit,
    when,
)

from flowguard.functions.columns import alias_columns
from flowguard.operators.lookup import Lookup

_WILDCARD = -1


def apply_allow_rules(cases: DataFrame, allow_rules: DataFrame) -> DataFrame:
    """Add ``suppressed`` and ``rule_id``, the smallest ID among the matching allow rules.

    A rule matches a case if its type, source prefix and destination prefix all match. Null is a
    wildcard, and prefixes are literal strings. To avoid a cross join, case addresses are truncated
    to the prefix lengths in use and matched with an equi-join.

    Args:
        cases: Distinct rows with ``anomaly_type``, ``src_ip`` and ``dst_ip``.
    """
    pattern_columns = {
        "typed": isnotnull("anomaly_type"),
        "src_length": coalesce(F.length("src_prefix"), lit(_WILDCARD)),
        "dst_length": coalesce(F.length("dst_prefix"), lit(_WILDCARD)),
    }
    rules = Lookup(
        allow_rules.groupBy(
            *alias_columns(pattern_columns), "anomaly_type", "src_prefix", "dst_prefix"
        ).agg(F.min("rule_id").alias("rule_id"))
    )
    # Safe to collect: the pattern count is bounded by address length, not by the number of rules.
    patterns = rules.table.select(*pattern_columns).distinct().collect() or [
        (False, _WILDCARD, _WILDCARD)
    ]
    pattern_array = arrays_zip(
        *(lit(list(values)) for values in zip(*patterns, strict=True))
    )
    exploded_cases = cases.select("*", inline(pattern_array).alias(*pattern_columns))

    def extract_prefix(side: str) -> Column:
        length = col(f"{side}_length")
        return when(length != _WILDCARD, left(f"{side}_ip", length))

    join_keys = {
        **{name: col(name) for name in pattern_columns},
        "anomaly_type": when(col("typed"), col("anomaly_type")),
        "src_prefix": extract_prefix("src"),
        "dst_prefix": extract_prefix("dst"),
    }
    return (
        rules.join(exploded_cases, join_keys, "left", nulls_match=True)
        .groupBy(cases.columns)
        .agg(
            F.min("rule_id").isNotNull().alias("suppressed"),
            F.min("rule_id").alias("rule_id"),
        )
    )
