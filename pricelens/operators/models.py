"""Learned answers: a category from a product name, and the next day's drop.

Both are Spark ML pipelines: features are built with native transformers and
the models train with distributed aggregates, so training data never leaves
the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.history import history_order
from pricelens.schemas import PRICE_DROP, PRICE_INCREASE

# Number of category labels the name model may predict.
TOP_CATEGORIES = 12

# Hashed feature space of name words, word pairs and character 4-grams.
NAME_FEATURES = 1 << 16


def _norm(c):
    return F.lower(F.trim(c))


def category_vocabulary(obs: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` most frequent non-NULL category values with their normalised form."""
    counts = obs.filter(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("category").asc()).limit(k)
    w = Window.partitionBy("norm").orderBy(F.col("n").desc(), F.col("category").asc())
    return (
        top.withColumn("norm", _norm(F.col("category")))
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(F.col("category").alias("label_category"), "norm")
    )


def name_training_set(obs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Distinct (name, label) pairs; labels are categories mapped onto the vocabulary.

    Training on distinct pairs keeps a product observed many times a day from
    outweighing the rest of the catalogue.
    """
    labelled = obs.filter(F.col("category").isNotNull()).select(
        "product_name", _norm(F.col("category")).alias("norm")
    ).distinct()
    return labelled.join(F.broadcast(vocabulary), "norm").select("product_name", "label_category")


def name_features() -> Pipeline:
    """Lower-cased words, word pairs and character 4-grams, hashed into a sparse vector.

    Character grams let unseen model names share evidence with known ones
    (``LaserLine`` and ``Laser`` both carry ``lase``).
    """
    words = RegexTokenizer(inputCol="product_name", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    chars = RegexTokenizer(inputCol="product_name", outputCol="chars", pattern="", toLowercase=True)
    grams = NGram(n=4, inputCol="chars", outputCol="grams")
    merged = SQLTransformer(statement="SELECT *, concat(words, pairs, grams) AS tokens FROM __THIS__")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NAME_FEATURES)
    return Pipeline(stages=[words, pairs, chars, grams, merged, tf])


class CategoryModel:
    """Multinomial logistic regression over name features, labels from the vocabulary."""

    def __init__(self, features, indexer, classifier):
        self.features = features
        self.indexer = indexer
        self.classifier = classifier

    def predict(self, names: DataFrame) -> DataFrame:
        """Predicted category for each row of ``names`` (column product_name)."""
        to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=self.indexer.labels)
        scored = self.classifier.transform(self.features.transform(names))
        return to_text.transform(scored).select("product_name", "predicted_category")


def train_category_model(train: DataFrame) -> CategoryModel:
    """Fit the name model on (product_name, label_category) rows."""
    features = name_features().fit(train)
    indexer = StringIndexer(inputCol="label_category", outputCol="label").fit(train)
    featurized = indexer.transform(features.transform(train))
    classifier = LogisticRegression(maxIter=100, regParam=0.001, family="multinomial").fit(featurized)
    return CategoryModel(features, indexer, classifier)


def category_from_name(obs: DataFrame) -> DataFrame:
    """For each name seen with a NULL category, the category its words predict."""
    vocab = category_vocabulary(obs).cache()
    model = train_category_model(name_training_set(obs, vocab))
    missing = obs.filter(F.col("category").isNull()).select("product_name").distinct()
    return model.predict(missing)


# -- next-day drop forecast -------------------------------------------------

FORECAST_FEATURES = ["last_drop", "last_increase", "change_ratio", "price_vs_mean", "drop_share", "run_length"]


def forecast_features(hist: DataFrame) -> DataFrame:
    """Per history row: features known on that day and whether the next row drops."""
    w = Window.partitionBy("product_id").orderBy(*history_order())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    trend = F.col("price_trend")
    is_drop = (trend == PRICE_DROP).cast("double")
    rows = hist.select(
        "product_id",
        "product_name",
        "category",
        "price_date",
        "avg_price",
        "prev_price",
        "price_change",
        trend,
        F.lead(trend).over(w).alias("next_trend"),
        F.avg("avg_price").over(upto).alias("_mean"),
        F.avg(is_drop).over(upto).alias("drop_share"),
        F.sum((trend != PRICE_DROP).cast("int")).over(upto).alias("_run_key"),
        F.row_number().over(w).alias("_pos"),
    )
    run = Window.partitionBy("product_id", "_run_key").orderBy("_pos")
    return rows.select(
        "product_id",
        "price_date",
        (trend == PRICE_DROP).cast("double").alias("last_drop"),
        (trend == PRICE_INCREASE).cast("double").alias("last_increase"),
        F.coalesce(F.try_divide(F.col("price_change"), F.col("prev_price")), F.lit(0.0)).alias("change_ratio"),
        F.coalesce(F.try_divide(F.col("avg_price"), F.col("_mean")) - 1.0, F.lit(0.0)).alias("price_vs_mean"),
        F.coalesce("drop_share", F.lit(0.0)).alias("drop_share"),
        (F.when(trend == PRICE_DROP, F.row_number().over(run) - 1).otherwise(0)).cast("double").alias("run_length"),
        F.when(F.col("next_trend").isNotNull(), (F.col("next_trend") == PRICE_DROP).cast("double")).alias("label"),
    )


def forecast_pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, probabilityCol="probability")
    return Pipeline(stages=[assemble, lr])


def price_drop_forecast(hist: DataFrame) -> DataFrame:
    """For each id's latest row, the probability that its next observed day is a drop.

    Trains on every row whose next row is known and scores each id's last row.
    """
    feats = forecast_features(hist).cache()
    model = forecast_pipeline().fit(feats.filter(F.col("label").isNotNull()))
    latest = feats.filter(F.col("label").isNull())
    scored = model.transform(latest)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "product_id",
        F.col("price_date").alias("last_date"),
        p.alias("drop_probability"),
        (p >= 0.5).alias("predicted_drop"),
    )
