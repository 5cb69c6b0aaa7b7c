"""Supervised classification of titles from their features, evaluated on a held-out test set."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions.literals import typed_literal
from reelkin.operators.centres import Centres
from reelkin.operators.feature_views import to_ml_vectors
from reelkin.operators.features import FeatureBundle
from reelkin.operators.labels import attach_labels
from reelkin.sources.scratch import materialize, materialize_with_metrics

# Ids are hashes, so those ending in one of these digits form a deterministic, pseudo-random 25% test split.
HELD_OUT_DIGITS = ("0", "1", "2", "3")


@dataclass(frozen=True)
class Prediction:
    """``rows`` has ``title_id``, ``usage``, ``label`` and ``predicted``. Accuracy is None if the test set is empty."""

    rows: DataFrame
    model: str
    test_accuracy: float | None


def predict_labels(bundle: FeatureBundle, labels: DataFrame) -> Prediction:
    """Predict a label for every title with naive Bayes or nearest centroid, whichever has higher training accuracy.

    Each model is fitted in one pass, and neither uses the test labels.
    """
    split_sql = f"CASE WHEN cluster IS NULL THEN 'unlabelled' WHEN right(title_id, 1) IN {HELD_OUT_DIGITS} THEN 'test'"
    titles = materialize(
        attach_labels(bundle.table, labels).withColumn(
            "usage", F.expr(f"{split_sql} ELSE 'train' END")
        )
    )
    centres = Centres.means_of(
        FeatureBundle(titles.where("usage = 'train'"), bundle.encoder)
        .vectors()
        .scaled()
    )
    titles = titles.withColumnRenamed("cluster", "label")
    bayes_df = _with_naive_bayes(
        FeatureBundle(titles, bundle.encoder), centres.clusters.tolist()
    )
    predictions_df = centres.assign(bayes_df, "features").withColumnRenamed(
        "cluster", "nearest_centre"
    )

    models = ("nearest_centre", "naive_bayes")
    correct_count_exprs = {
        f"{model}_{split}": F.expr(f"count_if(usage = '{split}' AND {model} = label)")
        for model in models
        for split in ("train", "test")
    }
    scored_df, metrics = materialize_with_metrics(
        predictions_df.select("title_id", "usage", "label", *models),
        n_test=F.expr("count_if(usage = 'test')"),
        **correct_count_exprs,
    )
    best_model = max(models, key=lambda model: metrics[f"{model}_train"])
    accuracy = (
        metrics[f"{best_model}_test"] / metrics["n_test"] if metrics["n_test"] else None
    )
    return Prediction(
        scored_df.selectExpr(
            "title_id", "usage", "label", f"{best_model} AS predicted"
        ),
        best_model,
        accuracy,
    )


def _with_naive_bayes(bundle: FeatureBundle, train_labels: list[int]) -> DataFrame:
    if not train_labels:
        return bundle.table.withColumn("naive_bayes", F.lit(None).cast("int"))
    classes = typed_literal(train_labels, "array<int>")
    features_df = to_ml_vectors(bundle).withColumn(
        "class", F.array_position(classes, F.col("label")) - 1
    )
    estimator = NaiveBayes(
        featuresCol="vector", labelCol="class", probabilityCol="", rawPredictionCol=""
    )
    predictions_df = estimator.fit(features_df.where("usage = 'train'")).transform(
        features_df
    )
    return predictions_df.select(
        *bundle.table.columns,
        classes[F.col("prediction").cast("int")].alias("naive_bayes"),
    )
