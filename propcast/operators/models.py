"""Random-forest price regression and market-segment classification (MLlib)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_number
from ..schemas import LISTING_FIELDS
from .messages import MODEL_INPUTS

SEED = 42
TRAIN_WEIGHT = 0.8
REGRESSOR_FEATURES = ("area_sqm",)
# Default for the optional unit-price feature when scoring bare areas.
DEFAULT_PRICE_PER_SQM = 50_000_000.0
SPLIT_COLUMNS = tuple(f.name for f in LISTING_FIELDS.fields)


def keyed_split(
    df: DataFrame,
    weight: float = TRAIN_WEIGHT,
    seed: int = SEED,
    columns: Sequence[str] = SPLIT_COLUMNS,
) -> Column:
    """'train' or 'test' from a seeded hash of the row's own values, so the
    split never depends on partitioning or on the run."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return F.when(u < weight, "train").otherwise("test")


def with_split(df: DataFrame, weight: float = TRAIN_WEIGHT, seed: int = SEED) -> DataFrame:
    return df.withColumn("split", keyed_split(df, weight, seed))


def regressor_pipeline(features: Sequence[str] = REGRESSOR_FEATURES, seed: int = SEED) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="price_millions",
        predictionCol="prediction",
        numTrees=10,
        maxDepth=5,
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def features_complete(features: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & is_number(f)
    return cond


def fit_price_regressor(
    train: DataFrame, features: Sequence[str] = REGRESSOR_FEATURES, seed: int = SEED
) -> PipelineModel:
    rows = train.filter(features_complete(features) & is_number("price_millions"))
    return regressor_pipeline(features, seed).fit(rows)


def regression_report(model: PipelineModel, split: DataFrame) -> DataFrame:
    """n_train, n_test, test RMSE and the RMSE of predicting the training mean."""
    train_mean = split.filter(F.col("split") == "train").agg(F.avg("price_millions")).first()[0]
    test = split.filter(F.col("split") == "test")
    scored = predict_prices(model, test)
    err = F.col("price_millions") - F.col("predicted_price")
    test_stats = scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("price_millions") - F.lit(train_mean), 2))).alias("baseline_rmse"),
    )
    counts = split.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    return counts.withColumn("_k", F.lit(0)).join(test_stats.withColumn("_k", F.lit(0)), "_k").select(
        "n_train", "n_test", "rmse", "baseline_rmse"
    )


def predict_prices(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_price``; rows missing a feature of the model get NULL and stay."""
    out = model.transform(rows)
    pred = F.when(features_complete(model.stages[0].getInputCols()), F.col("prediction"))
    return out.withColumn("predicted_price", pred).drop("features", "prediction")


def classifier_pipeline(seed: int = SEED) -> Pipeline:
    indexer = StringIndexer(
        inputCol="label", outputCol="labelIndex", stringOrderType="frequencyDesc", handleInvalid="error"
    )
    assembler = VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="labelIndex",
        numTrees=50,
        maxDepth=10,
        seed=seed,
        impurity="gini",
        maxBins=32,
        bootstrap=True,
        featureSubsetStrategy="auto",
    )
    return Pipeline(stages=[indexer, assembler, forest])


def class_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def score_classes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_label`` and its ``probability``. Needs no label column:
    the fitted indexer is skipped when its input is absent."""
    scored = model.transform(rows)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=class_labels(model))
    scored = to_label.transform(scored)
    prob = vector_to_array("probability")
    return scored.withColumn("probability", F.element_at(prob, F.col("prediction").cast("int") + 1)).drop(
        "features", "rawPrediction", "prediction"
    ).drop("labelIndex")


def save_model(model: PipelineModel, path: str) -> str:
    """Write a fitted pipeline with all its stages; an older model at the
    same path is replaced."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def index_labels(labels: DataFrame) -> DataFrame:
    """``label_index`` per labelled row: 0 for the most frequent label, ties
    by label text ascending. Rows with a NULL label are left out."""
    rows = labels.filter(F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc")
    return indexer.fit(rows).transform(rows)


def unambiguous_labels(labels: DataFrame) -> DataFrame:
    """One label per url, for urls whose non-NULL labels all agree.

    min and max combine map-side, so a url labelled very often never lands
    whole in one task.
    """
    return (
        labels.filter(F.col("label").isNotNull())
        .groupBy("url")
        .agg(F.min("label").alias("label"), F.max("label").alias("_hi"))
        .filter(F.col("label") == F.col("_hi"))
        .drop("_hi")
    )


def latest_inputs(decoded: DataFrame) -> DataFrame:
    """The classifier inputs of each url's latest message (greatest
    timestamp, then offset, then partition), with ``complete`` telling
    whether all eleven are usable numbers. ``decoded`` needs ``timestamp``."""
    from .messages import with_model_inputs

    rows = with_model_inputs(decoded).filter(F.col("url").isNotNull())
    latest = rows.groupBy("url").agg(
        F.max_by(F.struct(*MODEL_INPUTS), F.struct("timestamp", "offset", "partition")).alias("_m")
    )
    return latest.select("url", "_m.*")


def classifier_training_rows(decoded: DataFrame, labels: DataFrame) -> DataFrame:
    """url, label and the eleven inputs of every trainable url."""
    from .messages import complete_inputs

    return latest_inputs(decoded).join(unambiguous_labels(labels), "url", "inner").filter(complete_inputs())


def fit_classifier(training: DataFrame, seed: int = SEED) -> PipelineModel:
    return classifier_pipeline(seed).fit(training)


def training_recall(model: PipelineModel, training: DataFrame) -> DataFrame:
    """Per label: its index, training rows and the share predicted as it."""
    scored = model.transform(training)
    return scored.groupBy("label").agg(
        F.first("labelIndex").alias("label_index"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("labelIndex")).cast("double")).alias("train_recall"),
    )


def cross_validated(training: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """The label of each training row beside the one predicted by a model that hasn't seen the row.

    Rows are dealt into folds by a seeded hash of their url. ``training`` is read once for each fold.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(folds))
    predicted = []
    for i in range(folds):
        model = fit_classifier(training.filter(fold != i), seed)
        unseen = training.filter(fold == i).withColumnRenamed("label", "actual")
        predicted.append(score_classes(model, unseen).select(F.col("actual").alias("label"), "predicted_label"))
    return reduce(DataFrame.unionByName, predicted)


def precision_and_recall(predicted: DataFrame) -> DataFrame:
    """Per label: its rows, the rows predicted as it, those that are both, and the shares of these."""
    pairs = predicted.groupBy("label", "predicted_label").count()
    right = F.when(F.col("label") == F.col("predicted_label"), F.col("count")).otherwise(0)
    own = pairs.groupBy("label").agg(F.sum("count").alias("n_rows"), F.sum(right).alias("n_correct"))
    named = pairs.groupBy(F.col("predicted_label").alias("label")).agg(F.sum("count").alias("n_predicted"))
    n_predicted = F.coalesce("n_predicted", F.lit(0))
    return own.join(named, "label", "left").select(
        "label",
        "n_rows",
        n_predicted.alias("n_predicted"),
        "n_correct",
        F.try_divide("n_correct", n_predicted).alias("precision"),
        (F.col("n_correct") / F.col("n_rows")).alias("recall"),
    )
