"""Network-flow analytics and attack detection on Apache Spark."""

from flowguard.detection.detectors import Detections, detect, detect_all
from flowguard.detection.rules import ExfiltrationRule, FloodRule, Grain, PortScanRule
from flowguard.enrichment.features import enrich
from flowguard.plans.log_jobs import (
    JobSettings,
    detect_in_logs,
    export_logs,
    ingest_logs,
    transform_logs,
)
from flowguard.quality.report import QualityReport
from flowguard.session import build_session
from flowguard.sources.csv_logs import read_flow_csv

__all__ = [
    "Detections",
    "ExfiltrationRule",
    "FloodRule",
    "Grain",
    "JobSettings",
    "PortScanRule",
    "QualityReport",
    "build_session",
    "detect",
    "detect_all",
    "detect_in_logs",
    "enrich",
    "export_logs",
    "ingest_logs",
    "read_flow_csv",
    "transform_logs",
]
