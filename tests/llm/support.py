"""Test helpers and small corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df, get_physical_plan

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """bit bits blob component copies count document fingerprint hash ids kept key loss
    lot n_chars n_words order origin page path payload rank row score size spans target text_sha256
    weight _row _salt a.b""".split()
)

_LEXICON = [
    a + b
    for a in "ba de fi go ku la me no pu ri".split()
    for b in "n r s t l m k x".split()
]


def split_on_whitespace(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 80) -> str:
    """Generate text from a Markov chain in which each word has a few possible successors."""
    rng = random.Random(seed)
    word_index = rng.randrange(len(_LEXICON))
    words = []
    for _ in range(length):
        word_index = (7 * word_index + rng.randrange(9)) % len(_LEXICON)
        words.append(_LEXICON[word_index])
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\r\n\x0b\x0c", None, None),
        (None, prose(1), "en", "web"),
        (None, None, None, None),
        (4, prose(2), None, "books"),
        (5, prose(3), "en", None),
        (6, prose(4), "en", "web"),
        (6, prose(4), "en", "web"),
        (6, prose(5), "en", "web"),
        (7, prose(4), "en", "books"),
        (8, prose(6, 60_000), "en", "web"),
        (9, "Ünï ça va 𝒳😀 漢字 İΣ \x00 one\none\n\none", "xx", "Ünï"),
        (-10, "word", "en", ""),
    ]


def documents(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    return make_df(
        spark, [(*row, "en", "web")[:4] for row in rows], **DOCUMENT_COLUMNS
    ).coalesce(num_partitions)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def to_multiset(df, *columns) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    table = df.toArrow()
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def uses_python_execution(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow|ExistingRDD", get_physical_plan(df)))


def run_concurrently(*jobs) -> list:
    """Run jobs in a thread pool and return their results. A single job would leave cores idle."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda job: job(), jobs))
