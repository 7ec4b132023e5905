"""Data quality validation, reporting and cleaning for flow data."""
