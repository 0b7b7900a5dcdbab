"""Deduplicate web archive payloads and resolve revisit records to their originals.

Only headers are shuffled to decide which record is the original. A payload is shuffled only if a
Bloom filter flags it as a possible duplicate, and then only once per input task.

A null page gets an empty payload, and a null URL becomes `about:blank`. Payloads are never
truncated. A null `page_id` sorts last, and among identical rows one is chosen as the original.
Other columns are ignored. Empty input produces empty output.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
)

from strongroom.llm.bloom import deduplicate_by_key
from strongroom.llm.tables import nulls_last
from strongroom.llm.warc_files import read_archives, write_archives
from strongroom.operators.joins import skew_join
from strongroom.sources.scratch import materialize, scratch_scope

# Below this payload size, the header overhead of a revisit record outweighs the space saved.
MIN_REVISITED_BYTES = 100

_CAPTURE_COLUMNS = ("page_id", "url", "date", "http_header", "payload_digest")
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def pages_to_captures(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert pages to HTTP responses: `page_id`, `url`, `date`, `http_header`, HTML `payload`."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    header = concat(
        lit(header_prefix), octet_length(payload).cast("string"), lit("\r\n\r\n")
    )
    return pages.select(
        "page_id",
        coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url"),
        lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        header.cast("binary").alias("http_header"),
        payload.alias("payload"),
    )


def deduplicate_captures(
    captures: DataFrame, min_bytes: int = MIN_REVISITED_BYTES
) -> DataFrame:
    """Return one record per capture with new WARC headers, ready for `write_archives`.

    Among identical payloads of at least `min_bytes`, the first by `page_id`, date and URL becomes a
    response, and the rest become revisits that refer to it. Smaller payloads are always responses.
    """
    digest = col("payload_digest")
    captures = captures.withColumn("payload_digest", sha2("payload", 256))
    captures = captures.select(*_CAPTURE_COLUMNS, "payload")
    is_large = coalesce(octet_length("payload") >= min_bytes, lit(False))
    sort_key = struct(nulls_last("page_id"), "date", "url")
    row_id = monotonically_increasing_id()

    headers = materialize(
        captures.filter(is_large).select(
            *_CAPTURE_COLUMNS, sort_key.withField("serial", row_id).alias("rank")
        )
    )
    digest_stats = headers.groupBy(digest).agg(
        F.min("rank").alias("first"), count("*").alias("seen")
    )
    duplicate_digests = materialize(digest_stats.filter("seen > 1").drop("seen"))
    revisits = skew_join(headers, duplicate_digests, ["payload_digest"]).filter(
        "rank != first"
    )
    revisits = revisits.select(
        *_build_header_columns("revisit", col("rank.serial")),
        _record_id("response", col("first.date")).alias("refers_to_id"),
        col("first.url").alias("refers_to_url"),
        col("first.date").alias("refers_to_date"),
    )
    originals = deduplicate_by_key(captures.filter(is_large), digest, sort_key)
    return (
        originals.select(*_build_header_columns("response"), "payload")
        .union(
            captures.filter(~is_large).select(
                *_build_header_columns("response", row_id), "payload"
            )
        )
        .unionByName(revisits, allowMissingColumns=True)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the records with each revisit's payload columns filled in from its original.

    Copies whichever of `payload`, `payload_bytes` and `payload_digest` are present, and adds the
    original's `page_id` as `refers_to`. These are null for a revisit whose original is missing.
    """
    payload_columns = [name for name in _PAYLOAD_COLUMNS if name in records.columns]
    responses = records.filter("record_type = 'response'")
    revisits = materialize(
        records.filter("record_type = 'revisit'").drop(*payload_columns)
    )
    referenced_digests = materialize(revisits.select("stated_digest").distinct())
    original = struct(col("page_id").alias("refers_to"), *payload_columns)
    first_original = min_by(original, nulls_last("page_id"))
    originals = (
        skew_join(responses, referenced_digests, ["stated_digest"], "left_semi")
        .groupBy("stated_digest")
        .agg(first_original.alias("original"))
        .select("stated_digest", "original.*")
    )
    resolved = skew_join(revisits, materialize(originals), ["stated_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


@scratch_scope()
def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = MIN_REVISITED_BYTES
) -> None:
    """Rewrite archives, such as those from several crawls, with their payloads deduplicated."""
    captures = resolve_revisits(materialize(read_archives(spark, source)))
    if orphan := captures.filter("payload is null").select("record_id").first():
        raise ValueError(
            f"{source} lacks the original of revisit record {orphan.record_id}"
        )
    write_archives(deduplicate_captures(captures, min_bytes), target)


def _build_header_columns(record_type: str, *id_parts: Column) -> list[Column | str]:
    return [
        *_CAPTURE_COLUMNS,
        lit(record_type).alias("record_type"),
        _record_id(record_type, col("date"), *id_parts).alias("record_id"),
        concat(lit("sha256:"), "payload_digest").alias("stated_digest"),
    ]


def _record_id(record_type: str, *parts: Column) -> Column:
    """Build a name-based UUID, so that a revisit can derive its original's ID without a join."""
    name_hash = md5(concat_ws(" ", lit(record_type), "payload_digest", *parts))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
