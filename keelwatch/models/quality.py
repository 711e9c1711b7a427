"""Read and write the evaluation metrics of a saved model."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from keelwatch.sources.files import Folder

logger = logging.getLogger(__name__)

_METRICS_FILE = "quality.json"


def write_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, object]
) -> None:
    """Write a model's held-out evaluation metrics to its directory."""
    Folder(spark, model_dir).create_text(
        _METRICS_FILE, json.dumps(dict(metrics), indent=1)
    )
    logger.info("Quality of the model in %s: %s", model_dir, dict(metrics))


def read_metrics(spark: SparkSession, model_dir: str) -> dict:
    """Read the metrics written by :func:`write_metrics`."""
    return json.loads(Folder(spark, model_dir).read_text(_METRICS_FILE))
