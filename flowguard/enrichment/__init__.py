"""Time, traffic and port features used by detectors and reports."""
