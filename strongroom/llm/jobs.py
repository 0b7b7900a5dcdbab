"""Job entry points that run each operator over a full table in a corpus directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from strongroom.llm import bpe, secret_scan
from strongroom.llm.bloom import BloomFilter
from strongroom.llm.domain_scoring import cross_entropy_difference
from strongroom.llm.exact_dedup import find_exact_duplicate_groups
from strongroom.llm.html_extraction import extract_main_text
from strongroom.llm.mixing import assign_round_robin_weights, plan_mix
from strongroom.llm.quality import assess_quality
from strongroom.llm.simhash import find_simhash_groups
from strongroom.llm.tables import read_table
from strongroom.llm.toxicity import tag_toxic_spans, train_on_documents
from strongroom.llm.warc_files import read_archives, write_archives
from strongroom.llm.warc_revisits import (
    deduplicate_captures,
    pages_to_captures,
    resolve_revisits,
)
from strongroom.sources.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"


def load_default_tokenizer(directory: str | None = None) -> bpe.WordBpe:
    """Load the jobs' BPE tokenizer from `directory`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.WordBpe(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, perplexity and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return find_exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-document sampling plan with source weights 5, 2 and 1 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads and return the record metadata."""
    archive_dir = scratch_path(spark, "archives")
    captures = pages_to_captures(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    write_archives(deduplicate_captures(captures), archive_dir)
    headers = materialize(
        read_archives(spark, archive_dir).drop("payload", "http_header")
    )
    return resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate credentials in each document. With a persistent ledger, only new texts are scanned."""
    ledger = secret_scan.Ledger(spark, ledger_dir or scratch_path(spark, "ledger"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), ledger
    ).select(
        "path.doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return find_simhash_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on 75% of the labels and tag toxic spans in all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    tagger = train_on_documents(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return tag_toxic_spans(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality; lower means more similar."""
    docs = read_table(spark, data_dir, "documents")
    target_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    _, candidates = BloomFilter.of(target_ids, col("doc_id")).split(docs, col("doc_id"))
    target_docs = materialize(
        candidates.join(target_ids, "doc_id", "left_semi").select("text")
    )
    return cross_entropy_difference(docs, target_docs)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the IDs and text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, load_default_tokenizer(), and_decode=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(concat_ws(' ', cast(ids as array<string>)), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )
