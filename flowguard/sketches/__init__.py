"""Approximate detection and aggregation with documented error and small, fixed memory usage."""
