"""Predict a merchant's category from its name tokens and payment amounts."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    log1p,
    lower,
    pmod,
    split,
    substring,
    when,
)

from strongroom.functions.text import is_non_empty
from strongroom.sources.scratch import materialize

# Hash key prefixes that hold out a quarter of the labelled merchants for evaluation.
HELD_OUT_DIGITS = ("0", "1", "2", "3")

# Number of feature hashing buckets, which bounds the model size and each merchant's token list.
WORD_BUCKETS = 1 << 17
PRICE_BAND_WIDTH = 0.5
SMOOTHING = 0.05


def predict_categories(hub: DataFrame, raw: DataFrame) -> DataFrame:
    """Return every hub merchant with its dataset split and naive Bayes category prediction."""
    dataset_split = (
        when(~is_non_empty("category"), "unlabelled")
        .when(substring("merchant_hash_key", 1, 1).isin(*HELD_OUT_DIGITS), "held_out")
        .otherwise("train")
    )
    merchants = materialize(
        hub.join(_build_merchant_features(raw), "merchant_hash_key").select(
            "merchant_id", dataset_split.alias("merchant_role"), "category", "clues"
        )
    )
    output_columns = ["merchant_id", "merchant_role", "category"]
    training = merchants.filter("merchant_role = 'train'")
    if training.isEmpty():
        return merchants.select(
            *output_columns, lit(None).cast("string").alias("predicted_category")
        )

    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(training)
    stages = [
        CountVectorizer(
            inputCol="clues", outputCol="features", vocabSize=2 * WORD_BUCKETS
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(training))
    return model.transform(merchants).select(*output_columns, "predicted_category")


def _build_merchant_features(raw: DataFrame) -> DataFrame:
    """Collect each merchant's hashed name tokens and the price band of its mean log amount."""
    key = "merchant_hash_key"
    name_features = (
        raw.select(key, "merchant_name")
        .distinct()
        .select(
            key, explode(split(lower("merchant_name"), r"[^\p{L}\p{N}]+")).alias("word")
        )
        .filter(is_non_empty("word"))
        .select(
            key, pmod(F.hash("word"), lit(WORD_BUCKETS)).cast("string").alias("clue")
        )
    )
    price_band = floor(avg(log1p(F.abs("amount"))) / PRICE_BAND_WIDTH)
    price_features = raw.groupBy(key).agg(
        concat(lit("band "), price_band).alias("clue")
    )
    return (
        name_features.union(price_features)
        .groupBy(key)
        .agg(collect_set("clue").alias("clues"))
    )
