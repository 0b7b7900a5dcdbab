"""Extract the main text of web pages by block classification (after Kohlschütter et al., 2010).

A decision tree uses the word count and link density of each block and its two neighbours, plus
hints from the surrounding markup. It is trained on a small labelled dataset. The bundled dataset
was written by hand and describes thirteen page types, block by block.
"""

import csv
from collections.abc import Iterable, Mapping, Sequence
from importlib.resources import files
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from strongroom.llm.batches import map_text_batches
from strongroom.llm.decision_tree import Tree, classify, fit_tree
from strongroom.llm.html_blocks import Block, Zone, extract_text_blocks

FEATURES = (
    "is_furniture",
    "is_outside_content",
    "is_inside_content",
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
    "is_heading",
    "is_paragraph",
)

_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))


def compute_block_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute `FEATURES` for one page's blocks, treating its highest zone with text as content."""
    content_zone = max((block.zone for block in blocks), default=Zone.UNMARKED)
    stats = [
        (0, 0),
        *((block.linked_words / block.words, block.words) for block in blocks),
        (0, 0),
    ]
    return [
        (
            block.zone is Zone.FURNITURE,
            block.zone < max(content_zone, Zone.UNMARKED),
            block.zone == content_zone > Zone.UNMARKED,
            *stats[index + 1],
            *stats[index],
            *stats[index + 2],
            block.tag in _HEADINGS,
            block.tag == "p",
        )
        for index, block in enumerate(blocks)
    ]


def labelled_blocks() -> list[dict[str, str]]:
    """Load the bundled training set of labelled blocks."""
    csv_text = (
        files(__package__).joinpath("labelled_blocks.csv").read_text(encoding="utf-8")
    )
    return list(csv.DictReader(csv_text.splitlines()))


def train_block_classifier(
    labelled_rows: Iterable[Mapping], max_depth: int = 8, min_leaf: int = 2
) -> Tree:
    """Fit a tree to rows in the `labelled_blocks` format: complete pages, each in page order."""
    features, labels = [], []
    for _, page in groupby(labelled_rows, lambda row: row["page"]):
        rows = list(page)
        features += compute_block_features([_row_to_block(row) for row in rows])
        labels += [bool(int(row["is_content"])) for row in rows]
    return fit_tree(
        _to_feature_matrix(features), np.array(labels, bool), max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Extract the main text from each page's `html`, returning `page_id`, `url`, `text`, `n_chars`.

    `text` holds the content blocks in page order, one per line. It is empty if the page is null,
    empty or all boilerplate. Pages are parsed independently and never truncated, so null or
    duplicate ids and rows are allowed. Other columns are ignored. Empty input produces empty output.
    """
    tree = (
        train_block_classifier(labelled_blocks()) if classifier is None else classifier
    )

    def extract_batch(htmls: pa.Array) -> dict[str, list[str]]:
        parsed = [extract_text_blocks(html) for html in htmls.to_pylist()]
        is_content = classify(
            tree,
            _to_feature_matrix(
                [row for page in parsed for row in compute_block_features(page)]
            ),
        )
        page_masks = np.split(
            is_content, np.cumsum([len(page) for page in parsed])[:-1]
        )
        content_blocks = map(compress, parsed, page_masks)
        return {
            "text": [
                "\n".join(block.text for block in blocks) for blocks in content_blocks
            ]
        }

    texts_df = map_text_batches(
        pages.select("page_id", "url", "html"), extract_batch, "text string", "html"
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def _row_to_block(row: Mapping) -> Block:
    zone = Zone[row["zone"].upper()]
    return Block("", int(row["words"]), int(row["linked_words"]), row["tag"], zone)


def _to_feature_matrix(rows: list[tuple[float, ...]]) -> np.ndarray:
    return np.array(rows, float).reshape(-1, len(FEATURES))
