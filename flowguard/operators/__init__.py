"""Relational operators that keep results exact and partitions balanced under key skew."""
