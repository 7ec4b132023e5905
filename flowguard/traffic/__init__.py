"""Baseline traffic analytics: volumes, temporal patterns, hosts, sessions and distributions."""
