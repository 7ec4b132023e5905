"""ML queries over a data folder. Models and reports are written to a new workspace folder."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowguard.enrichment.features import enrich
from flowguard.functions.addresses import is_internal
from flowguard.learning.classifier import (
    classify,
    compute_label_metrics,
    train_classifier,
)
from flowguard.learning.forecast import forecast_hourly_flows
from flowguard.learning.novelty import score_novelty, train_novelty_model
from flowguard.learning.signatures import mine_signatures
from flowguard.sources.tables import read_flows, read_table
from flowguard.storage.workspace import new_folder_path
from flowguard.storage.writers import write_parquet, write_small_csv

# Default cutoff between the training history and the forecast.
FORECAST_START = datetime(2025, 3, 13)

_log = logging.getLogger(__name__)


def classify_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archive, classify every feed record, and report precision and recall per label."""
    output_dir = new_folder_path(spark, "classifier")
    train_classifier(read_table(spark, data_dir, "flows"), f"{output_dir}/model")
    classified = classify(
        read_table(spark, data_dir, "flow_feed"), f"{output_dir}/model"
    )
    predictions = write_parquet(
        classified.select("record_id", "label", "predicted_label", "confidence"),
        f"{output_dir}/predictions",
    )
    write_small_csv(
        compute_label_metrics(predictions), f"{output_dir}/scores", "scores.csv"
    ).show()
    _log.info("The model, its predictions and its scores are in %s", output_dir)
    return predictions


def score_unusual_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a novelty model on the archive's normal traffic and score each feed record."""
    model_path = new_folder_path(spark, "novelty-model")
    train_novelty_model(read_table(spark, data_dir, "flows"), model_path)
    scored = score_novelty(read_table(spark, data_dir, "flow_feed"), model_path)
    return scored.select("record_id", "label", "score")


def forecast_host_activity(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return four days of forecast and actual hourly flow counts for each internal host."""
    return forecast_hourly_flows(
        read_flows(spark, data_dir).filter(is_internal("src_ip")), start
    )


def mine_attack_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal combinations of flow features that identify each attack label."""
    return mine_signatures(enrich(read_flows(spark, data_dir)))
