"""Turn raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one, and all but the last preserve the input
schema. See each stage's operator for how it handles nulls, empty and very long texts, duplicate
rows, extra columns and empty tables.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from strongroom.llm import bpe
from strongroom.llm.exact_dedup import drop_exact_duplicates
from strongroom.llm.jobs import SOURCE_WEIGHTS, load_default_tokenizer
from strongroom.llm.mixing import assign_round_robin_weights, mix
from strongroom.llm.quality import drop_low_quality
from strongroom.llm.simhash import drop_near_duplicates
from strongroom.llm.tables import read_table
from strongroom.session import build_session
from strongroom.sources.scratch import scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their language's perplexity range."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning `doc_id`, token `ids`, their `decoded` form and `n_tokens`."""
    encoded = bpe.encode(docs, load_default_tokenizer(), and_decode=True)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder, writing each stage's output as Parquet.

    A stage's scratch tables are released when it ends, and intermediate outputs when the run ends.
    """

    def run_stage(stage: Stage, docs: DataFrame, path: str) -> DataFrame:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    *intermediate_stages, (last_name, last_stage) = STAGES
    result_path = scratch_path(spark, last_name)
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope():
        for name, stage in intermediate_stages:
            docs = run_stage(stage, docs, scratch_path(spark, name))
        return run_stage(last_stage, docs, result_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.corpus).write.parquet(options.output)
