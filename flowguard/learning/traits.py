"""Flow features encoded as small integers.

Addresses are encoded only as internal or external. Every value, including missing and invalid
ones, maps to a fixed bin, so models train on counts per bin combination. The count table grows
very little with the archive and is independent of input row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from flowguard.enrichment.features import FIRST_EPHEMERAL_PORT, FIRST_REGISTERED_PORT
from flowguard.functions.addresses import is_internal
from flowguard.functions.numbers import log_bucket
from flowguard.schema import FLAGS, MAX_PORT, PROTOCOLS

# Standard ports of common enterprise services, by category.
SERVICE_PORTS = {
    "none": (0,),
    "web": (80, 443, 8080, 8443),
    "remote_access": (22, 445, 3389),
    "infrastructure": (53, 67, 88, 123, 161, 389, 514, 631),
    "mail": (25, 143, 587, 993),
    "database": (1433, 3306, 5432),
    "transfer": (21, 500, 873, 4500),
}
_INVALID, _MISSING = -1, -2


def _to_int_feature(value: Column) -> Column:
    return coalesce(value.cast("int"), lit(_MISSING))


def _encode_category(column: str, categories: Sequence[str]) -> Column:
    return _to_int_feature(array_position(lit(list(categories)), col(column)))


def size(column: str, bins_per_doubling: float) -> Column:
    """Bin a counter column on a log scale."""
    value = col(column)
    return _to_int_feature(
        when(value < 0, _INVALID).otherwise(log_bucket(value, bins_per_doubling))
    )


def is_answered() -> Column:
    """Encode whether any bytes were received."""
    return _to_int_feature(col("bytes_received") > 0)


def is_internal_address(column: str) -> Column:
    """Encode whether the address in ``column`` is internal."""
    return _to_int_feature(is_internal(column))


def protocol() -> Column:
    """Encode the protocol; unknown and misspelled values share a code."""
    return _encode_category("protocol", PROTOCOLS)


def flag() -> Column:
    """Encode the flag; unknown and misspelled values share a code."""
    return _encode_category("flag", FLAGS)


def encode_port() -> Column:
    """Encode the destination port as its number; out-of-range values share a code."""
    dst_port = col("dst_port")
    return _to_int_feature(
        when(~dst_port.between(0, MAX_PORT), _INVALID).otherwise(dst_port)
    )


def service() -> Column:
    """Encode the destination port's service category, falling back to its port range."""
    dst_port = col("dst_port")
    conditions = [dst_port.isin(*ports) for ports in SERVICE_PORTS.values()]
    conditions += [
        dst_port < FIRST_REGISTERED_PORT,
        dst_port < FIRST_EPHEMERAL_PORT,
        dst_port.isNotNull(),
    ]
    return _to_int_feature(
        coalesce(*(when(condition, code) for code, condition in enumerate(conditions)))
    )
