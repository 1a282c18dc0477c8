"""Model jobs: price regression and market-segment classification.

Fitted models are stored under the session's shared folder
(``spark.checkpoint.dir``), one per data folder, so a scoring job reloads
the model that the training job of the same data saved. A scoring job whose
model is not stored yet trains it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_number
from ..operators import listings, messages, models
from ..operators.reports import accuracy_report
from ..session import data_key, path_exists, read_table, settled, work_dir
from .market import enrich_listings


def regressor_path(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, "models", f"price-regressor-{data_key(data_dir)}")


def classifier_path(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, "models", f"segment-classifier-{data_key(data_dir)}")


def _listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_listings(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = models.with_split(_listing_rows(spark, data_dir))
    return rows.select("property_id", "price_millions", "area_sqm", "split")


def fit_price_model(
    spark: SparkSession, data_dir: str, features: Sequence[str] = models.REGRESSOR_FEATURES
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the seeded training part; returns the model and the split rows."""
    split = settled(models.with_split(_listing_rows(spark, data_dir)))
    model = models.fit_price_regressor(split.filter(F.col("split") == "train"), features)
    return model, split


def train_price_regressor(
    spark: SparkSession, data_dir: str, features: Sequence[str] = models.REGRESSOR_FEATURES
) -> DataFrame:
    """Fit, save the model, and report n_train, n_test, rmse, baseline_rmse.

    The one-row report is also written beside the model as ``metrics``.
    """
    model, split = fit_price_model(spark, data_dir, features)
    path = models.save_model(model, regressor_path(spark, data_dir))
    report = models.regression_report(model, split)
    report.write.mode("overwrite").parquet(f"{path}-metrics")
    return spark.read.parquet(f"{path}-metrics")


def saved_regressor(spark: SparkSession, data_dir: str) -> PipelineModel:
    path = regressor_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        train_price_regressor(spark, data_dir).collect()
    return models.load_model(path)


def predict_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_regressor(spark, data_dir)
    rows = _listing_rows(spark, data_dir)
    scored = models.predict_prices(model, rows)
    return scored.withColumn("prediction_accuracy", listings.accuracy_pct()).select(
        "property_id", "price_millions", "area_sqm", "predicted_price", "prediction_accuracy"
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a freshly fitted model and with its saved-and-reloaded copy."""
    model, _ = fit_price_model(spark, data_dir)
    path = models.save_model(model, work_dir(spark, "models", f"roundtrip-{data_key(data_dir)}"))
    reloaded = models.load_model(path)
    rows = _listing_rows(spark, data_dir).select("property_id", "area_sqm", "price_per_sqm")
    first = models.predict_prices(model, rows).withColumnRenamed("predicted_price", "prediction_saved")
    both = models.predict_prices(reloaded, first).withColumnRenamed("predicted_price", "prediction_reloaded")
    return both.select("property_id", "area_sqm", "prediction_saved", "prediction_reloaded")


def price_for_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price of every distinct listed area, other features at
    their defaults."""
    model = saved_regressor(spark, data_dir)
    areas = read_table(spark, data_dir, "listing_feed").select("area_sqm").filter(is_number("area_sqm")).distinct()
    rows = areas.withColumn("price_per_sqm", F.lit(models.DEFAULT_PRICE_PER_SQM))
    return models.predict_prices(model, rows).select("area_sqm", "predicted_price")


def scored_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model, score all listings and report accuracy per district."""
    model, rows = fit_price_model(spark, data_dir)
    scored = models.predict_prices(model, rows).withColumn("prediction_accuracy", listings.accuracy_pct())
    return accuracy_report(scored)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(
        read_table(spark, data_dir, "feature_messages"), keep=("partition", "offset", "timestamp")
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.index_labels(read_table(spark, data_dir, "segment_labels")).select("url", "label", "label_index")


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled(
        models.classifier_training_rows(_decoded(spark, data_dir), read_table(spark, data_dir, "segment_labels"))
    )


def train_listing_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the segment classifier, save it, report per-label training recall."""
    training = _training_rows(spark, data_dir)
    model = models.fit_classifier(training)
    models.save_model(model, classifier_path(spark, data_dir))
    return models.training_recall(model, training).select("label", "label_index", "n_rows", "train_recall")


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does the segment classifier do on listings that it hasn't seen?"""
    return models.precision_and_recall(models.cross_validated(_training_rows(spark, data_dir)))


def saved_classifier(spark: SparkSession, data_dir: str) -> PipelineModel:
    path = classifier_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        train_listing_classifier(spark, data_dir).collect()
    return models.load_model(path)


def score_messages(model: PipelineModel, decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored messages, rejects): predicted label and probability of every
    message with all eleven inputs; the others apart with partition, offset."""
    good, rejects = messages.split_complete(decoded)
    scored = models.score_classes(model, good)
    return scored.select("partition", "offset", "url", "predicted_label", "probability"), rejects


def score_listing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_classifier(spark, data_dir)
    scored, _ = score_messages(model, messages.decode_messages(read_table(spark, data_dir, "feature_messages")))
    return scored
