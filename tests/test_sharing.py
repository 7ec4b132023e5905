"""Tests for IP address pseudonymization. All secrets are dummy test values."""

import hashlib
from ipaddress import IPv4Address
from itertools import combinations

from flowguard.plans.sharing import export_pseudonymized
from tests.support import flow, make_df, rows


def test_pseudonymization_preserves_prefixes_and_cleans_up_mapping(
    spark, tmp_path, stored_steps
):
    addresses = ["0.0.0.0", "10.0.0.1", "10.0.0.2", "10.0.9.1", "255.255.255.255"]
    addresses += ["10.0.0.01", None]
    flows_df = make_df(
        spark, [flow(src_ip=ip, packets=n) for n, ip in enumerate(addresses)], "flows"
    )
    steps_before = stored_steps()
    exported_df = export_pseudonymized(flows_df, str(tmp_path), "made up")
    *pseudonyms, invalid_ip_result, null_ip_result = (
        ip for _, ip in rows(exported_df, "packets", "src_ip")
    )

    def get_xor_bit_lengths(ips):
        return [
            (int(a) ^ int(b)).bit_length()
            for a, b in combinations(map(IPv4Address, ips), 2)
        ]

    assert get_xor_bit_lengths(pseudonyms) == get_xor_bit_lengths(addresses[:5])
    assert not set(pseudonyms) & set(addresses)
    assert (invalid_ip_result, null_ip_result) == (
        hashlib.sha256(b"made up#10.0.0.01").hexdigest(),
        None,
    )
    assert stored_steps() == steps_before
