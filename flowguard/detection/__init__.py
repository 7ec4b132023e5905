"""Rule-based port scan, flood and exfiltration detectors, with variants and threshold tuning."""
