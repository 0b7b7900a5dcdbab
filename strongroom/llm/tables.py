"""Corpus table schemas and the column conventions shared by all operators.

Operators that report on documents read only their documented columns and return one row per input
row. Operators that filter documents pass all columns through unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from strongroom.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in `SCHEMAS` from a corpus directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def identity(*content_columns: str) -> Column:
    """Build a row key from `doc_id` and a content hash, since IDs may be null or duplicated."""
    # Hash each column separately, since a multi-column hash skips nulls and loses their position.
    digest = xxhash64(*(xxhash64(name) for name in content_columns))
    return struct("doc_id", digest.alias("content"))


def nulls_last(column: str) -> Column:
    """Return a sort key that orders by the column with nulls last."""
    return struct(isnull(column).alias("missing"), col(column).alias("value"))
