"""Queries that train a model, report its evaluation metrics on held-out data and return its predictions."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from creditroll.learning import casting, classifiers
from creditroll.learning.holdout import ModelResult
from creditroll.plans.scratch import scratch_path
from creditroll.plans.sizing import repartition_if_small
from creditroll.queries import inputs
from creditroll.sources.files import HadoopPath
from creditroll.sources.tables import read_table

log = logging.getLogger(__name__)


def _report_and_get_predictions(model: str, result: ModelResult) -> DataFrame:
    spark = result.predictions.sparkSession
    metrics_path = scratch_path(spark, "quality") + ".json"
    HadoopPath(spark, metrics_path).write_text(
        json.dumps({"model": model, **result.quality})
    )
    log.info(
        "Held-out quality of the %s, also in %s: %s",
        model,
        metrics_path,
        result.quality,
    )
    return result.predictions


def classify_film_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each page is a film article, using only its prose."""
    pages_df = repartition_if_small(inputs.load_complete_pages(spark, tables))
    return _report_and_get_predictions(
        "film page classifier", classifiers.classify_film_pages(pages_df)
    )


def classify_cast_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each cast mention is valid, using the surrounding words."""
    return _report_and_get_predictions(
        "cast mention classifier",
        classifiers.classify_cast_mentions(inputs.load_film_pages(spark, tables)),
    )


def predict_search_field(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the most likely target field for each search that users entered."""
    return _report_and_get_predictions(
        "field predictor",
        classifiers.predict_search_field(read_table(spark, tables, "search_requests")),
    )


def recommend_actors(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend ten actors that each director is likely to cast next."""
    return _report_and_get_predictions(
        "actor recommender", casting.recommend_actors(inputs.catalogue(spark, tables))
    )
