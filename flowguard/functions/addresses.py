"""Predicates and conversions for IP addresses, which flow logs store as unvalidated strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    isnotnull,
    lit,
    shiftright,
    substring_index,
    when,
)

from flowguard.functions.columns import ColumnOrName, any_of, as_column

# String prefixes of the organisation's internal addresses.
INTERNAL_PREFIXES = ("192.168.", "10.0.")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_PREFIX_LENGTH = r"(?:3[0-2]|[12]?\d)"


def is_internal(
    address: ColumnOrName, prefixes: Sequence[str] = INTERNAL_PREFIXES
) -> Column:
    """Check whether the untrimmed address starts with any of the prefixes; null for null input."""
    address = as_column(address)
    return any_of(address.startswith(prefix) for prefix in prefixes)


def is_ipv4(address: ColumnOrName) -> Column:
    """Check whether the address is valid dotted-decimal IPv4, without padding or leading zeros."""
    return as_column(address).rlike(rf"^{_IPV4}\z")


def ipv4_number(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer, or null if it is invalid."""
    address = as_column(address)
    number = lit(0)
    for position in range(1, 5):
        octet = substring_index(substring_index(address, ".", position), ".", -1)
        number = number * 256 + octet.try_cast("bigint")
    return when(is_ipv4(address), number)


def format_ipv4(number: ColumnOrName) -> Column:
    """Format an integer as a dotted-decimal IPv4 address; the inverse of ``ipv4_number``."""
    octets = [
        shiftright(number, bits).bitwiseAND(255).cast("string")
        for bits in (24, 16, 8, 0)
    ]
    return when(isnotnull(number), concat_ws(".", *octets))


def is_cidr(text: ColumnOrName) -> Column:
    """Check whether the string is valid IPv4 CIDR notation (``a.b.c.d/n``)."""
    return as_column(text).rlike(rf"^{_IPV4}/{_PREFIX_LENGTH}\z")
