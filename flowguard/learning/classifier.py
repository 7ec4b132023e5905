"""A random forest that classifies each flow as normal traffic or an attack type."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    explode,
    get,
    lit,
    try_divide,
)

from flowguard.functions.columns import alias_columns, explode_rows
from flowguard.learning import traits
from flowguard.operators.lookup import Lookup
from flowguard.schema import KNOWN_LABELS

_CELLS_PER_TASK = 20_000
# A negligible prior weight per label gives the model all four classes regardless of training data.
_PRIOR_WEIGHT = 2.0**-10


def _known_labels_array() -> Column:
    return lit(list(KNOWN_LABELS))


def _build_features() -> dict[str, Column]:
    return {
        "sent": traits.size("bytes_sent", 3),
        "received": traits.size("bytes_received", 0.5),
        "duration": traits.size("duration_ms", 1),
        "packet_count": traits.size("packets", 2),
        "service": traits.service(),
        "protocol_code": traits.protocol(),
        "flag_code": traits.flag(),
        "from_inside": traits.is_internal_address("src_ip"),
        "to_inside": traits.is_internal_address("dst_ip"),
    }


def train_classifier(
    flows: DataFrame, model_path: str, trees: int = 16, depth: int = 10, seed: int = 0
) -> None:
    """Train on the flows with a known label and save the model to a new path.

    Flows with identical features and label are aggregated into one weighted example. This keeps
    the training set small for the forest's repeated passes while still using every flow,
    including rare attacks.
    """
    features = _build_features()
    bin_counts = Lookup(
        flows.filter(col("label").isin(*KNOWN_LABELS))
        .groupBy("label", *alias_columns(features))
        .count()
    )
    prior = flows.sparkSession.range(1).select(
        explode(_known_labels_array()), *(lit(0) for _ in features), lit(_PRIOR_WEIGHT)
    )
    # The forest samples split points by row position, so partitioning and order must be deterministic.
    examples = (
        bin_counts.table.union(prior)
        .repartition(bin_counts.row_count // _CELLS_PER_TASK + 2, *features)
        .sortWithinPartitions(*features, "label")
        .select(
            array_to_vector(array(*features)).alias("features"),
            (array_position(_known_labels_array(), col("label")) - 1).alias("label"),
            "count",
        )
    )
    forest = RandomForestClassifier(
        weightCol="count",
        numTrees=trees,
        maxDepth=depth,
        maxBins=256,
        impurity="entropy",
        featureSubsetStrategy="0.5",
        bootstrap=False,
        seed=seed,
    )
    forest.fit(examples).save(model_path)


def classify(flows: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_label`` and ``confidence`` using the saved model. Supports streaming input."""
    model = RandomForestClassificationModel.load(model_path)
    features = array_to_vector(array(*_build_features().values()))
    return model.transform(flows.withColumn("features", features)).select(
        *flows.columns,
        get(_known_labels_array(), col("prediction").cast("int")).alias(
            "predicted_label"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def compute_label_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per known label, ignoring rows without a known label."""

    def build_metrics(label: str) -> dict[str, Column]:
        actual = col("label") == label
        predicted = col("predicted_label") == label
        true_positives = count_if(actual & predicted)
        return {
            "label": lit(label),
            "records": count_if(actual),
            "precision_rate": try_divide(true_positives, count_if(predicted)),
            "recall_rate": try_divide(true_positives, count_if(actual)),
            "f1": try_divide(
                2 * true_positives, count_if(actual) + count_if(predicted)
            ),
        }

    labelled = predictions.filter(col("label").isin(*KNOWN_LABELS))
    return labelled.select(explode_rows(*map(build_metrics, KNOWN_LABELS)))
