"""Extract the main text of web pages with a decision tree over shallow text features.

Based on Kohlschütter, Fankhauser and Nejdl (2010): a page is a flat list of text blocks, and each
block is classified by its word count and link density and those of its neighbours. This version
adds markup features. Python is only used to split pages into blocks. The tree is trained with MLlib
and applied as a per-row SQL expression, so extraction needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple, get_type_hints

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.text_blocks import Block, extract_text_blocks

_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int32(),
    float: pa.float64(),
    bool: pa.bool_(),
}
_BLOCK_FIELD_TYPES = get_type_hints(Block)
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            name: _ARROW_TYPES[field_type]
            for name, field_type in _BLOCK_FIELD_TYPES.items()
        }
    )
)

# Counts are binned on a log2 scale in steps of 0.5, and ratios in steps of 0.1. Finer bins would
# overfit a small training set.
_BINNING_TEMPLATES = {
    int: "least(floor(2 * log2(1 + {})), 16)",
    float: "ceil(10 * {})",
    bool: "int({})",
}

# MLlib computes split thresholds from a sample, which depends on partitioning, only when the number
# of examples exceeds the square of this value.
_MAX_BINS = 1024

# Feature expressions for ``block``, the element at index ``i`` of a page's ``blocks``.
_FEATURES = [
    *(
        _BINNING_TEMPLATES[_BLOCK_FIELD_TYPES[name]].format(f"block.{name}")
        for name in Block._fields[1:]
    ),
    *(
        _BINNING_TEMPLATES[_BLOCK_FIELD_TYPES[name]].format(
            f"coalesce(get(blocks, i + {offset}).{name}, 0)"
        )
        for offset in (-1, 1)
        for name in ("words", "link_density")
    ),
]


class MainTextModel(NamedTuple):
    """A fitted decision tree as a SQL predicate on a block, which can be read, saved and reused."""

    is_content: str

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace each page's ``html`` with its main ``text`` and the text length ``n_chars``.

        Content blocks are joined with newlines in page order. Null, empty and content-free pages
        produce an empty string. Malformed HTML is parsed on a best-effort basis, and there is no
        page size limit. Rows are processed independently, including duplicates, and empty input
        produces empty output. Existing ``text`` and ``n_chars`` columns are overwritten, and other
        columns are preserved.
        """
        text_expr = (
            f"array_join(filter(blocks, (block, i) -> {self.is_content}).text, '\\n')"
        )
        without_text = pages.drop("text", "n_chars")
        return (
            without_text.select(struct("*").alias("page"), _extract_blocks("html"))
            .selectExpr("page", f"{text_expr} AS text")
            .selectExpr("page.*", "text", "bigint(length(text)) AS n_chars")
            .drop("html")
        )


def fit_main_text(labelled_pages: DataFrame, *, max_depth: int = 10) -> MainTextModel:
    """Train a block classifier on ``html`` pages, using ``main_text`` lines as positive labels.

    A null ``main_text`` means that the page has no content. Up to a million blocks, the tree does
    not depend on the order or partitioning of the pages. Raises ``ValueError`` if the pages contain
    no text.
    """
    label_expr = (
        "double(array_contains(split(coalesce(main_text, ''), '\\n'), block.text))"
    )
    example_expr = (
        f"struct(array({', '.join(_FEATURES)}) AS values, {label_expr} AS label)"
    )
    examples = (
        labelled_pages.select("main_text", _extract_blocks("html"))
        .selectExpr(f"inline(transform(blocks, (block, i) -> {example_expr}))")
        .select(array_to_vector("values").alias("features"), "label")
        .withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
        .cache()
    )
    try:
        if not examples.count():
            raise ValueError("the labelled pages hold no text to learn from")
        tree = DecisionTreeClassifier(
            impurity="entropy",
            maxDepth=max_depth,
            maxBins=_MAX_BINS,
            minInstancesPerNode=10,
            seed=0,
        ).fit(examples)
    finally:
        examples.unpersist()
    return MainTextModel(_tree_to_sql(iter(tree.toDebugString.splitlines()[1:])))


def _extract_blocks(html_column: str) -> Column:
    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def split_pages(pages: pa.Array) -> pa.Array:
        def parse_batch(batch: pa.Array) -> pa.Array:
            raw_pages = batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
            blocks = [
                extract_text_blocks(page.decode(errors="replace")) for page in raw_pages
            ]
            return pa.array(blocks, _BLOCKS_TYPE)

        return pa.concat_arrays(
            [parse_batch(pages[i : i + 256]) for i in range(0, len(pages) + 1, 256)]
        )

    return split_pages(html_column).alias("blocks")


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in MLlib's ``toDebugString`` output to a SQL expression.

    The debug string is the only public Python API that exposes the tree structure.
    """
    line = next(lines).strip()
    if line.startswith("Predict"):
        return str(line.endswith("1.0")).lower()
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return (
        f"IF({_FEATURES[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"
    )
