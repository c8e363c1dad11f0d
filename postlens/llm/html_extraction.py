"""Extracting a page's main text by classifying its flat text blocks with a decision tree.

As in Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010), the tree sees
the word count and link density of a block and of its two neighbours. Those can't tell a one-line
advert from a one-line paragraph, so it also sees which zone of the page each lies in.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

from postlens.llm.batches import map_slices
from postlens.llm.html_blocks import parse_text_blocks
from postlens.llm.tables import sanitize_text, temp_column_name

_BLOCKS_SCHEMA = """array<struct<
    text: string, words: int, link_density: double, headline: boolean, zone: int>>"""
_BLOCK_ARROW_TYPE = pa.struct(
    {
        "text": "string",
        "words": "int32",
        "link_density": "double",
        "headline": "bool",
        "zone": "int32",
    }
)


def extract_blocks(html: str = "html") -> Column:
    """The text blocks of a column of pages, as one array per page."""

    def parse(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_text_blocks(page) for page in pages.to_pylist()],
            pa.list_(_BLOCK_ARROW_TYPE),
        )

    return map_slices(sanitize_text(html), parse, _BLOCKS_SCHEMA)


def label_blocks(
    pages: DataFrame, html: str = "html", main_text: str = "text"
) -> DataFrame:
    """A training table from pages with a known main text, whose lines are the content blocks."""
    lines = split(sanitize_text(main_text), "\n").alias("lines")
    parsed = pages.select(extract_blocks(html).alias("blocks"), lines)

    def labelled(block: Column) -> Column:
        return block.withField(
            "content", array_contains("lines", block.text)
        ).dropFields("text")

    return parsed.select(transform("blocks", labelled).alias("blocks"))


@dataclass(frozen=True)
class BlockTree:
    """A trained tree, in the readable form that MLlib prints."""

    rules: str

    @classmethod
    def fit(
        cls, labelled: DataFrame, depth: int = 8, leaf_size: int = 12
    ) -> "BlockTree":
        """Learn from all ``blocks`` of a non-empty table such as ``label_blocks`` makes."""
        blocks = col("blocks")

        def example(block: Column, at: Column) -> Column:
            label = block.content.cast("double").alias("label")
            return struct(array(_block_features(blocks, at)).alias("features"), label)

        examples = labelled.select(inline(transform(blocks, example)))
        examples = examples.withColumn("features", array_to_vector("features"))
        learner = DecisionTreeClassifier(
            maxDepth=depth, minInstancesPerNode=leaf_size, seed=0
        )
        return cls(learner.fit(examples).toDebugString.partition("\n")[2])

    def is_content(self, blocks: Column, at: Column) -> Column:
        """The tree's verdict on one block of a page, as an expression that runs in the JVM."""
        features = _block_features(blocks, at)

        def subtree(lines: Iterator[str]) -> Column:
            match next(lines).strip(" )").split():
                case ["If", "(feature", number, "<=", cut]:
                    below = subtree(lines)
                    _ = next(lines)
                    above = subtree(lines)
                    return when(features[int(number)] <= float(cut), below).otherwise(
                        above
                    )
                case ["Predict:", label]:
                    return lit(float(label) > 0)
                case line:
                    raise ValueError(f"Not a line of a tree: {line}")

        return subtree(iter(self.rules.splitlines()))


def extract_main_text(
    pages: DataFrame, tree: BlockTree, html: str = "html"
) -> DataFrame:
    """Add ``text``: the content blocks of each whole page, in order, joined by line feeds.

    It is empty for a null or empty page and for one without content. Broken markup is read as far
    as it goes. Pages are handled one by one without a shuffle, so repeated rows stay repeated.
    """
    name = temp_column_name()
    content = F.filter(name, lambda _, at: tree.is_content(col(name), at))
    parsed = pages.withColumn(name, extract_blocks(html))
    return parsed.withColumn("text", array_join(content.text, "\n")).drop(name)


def _block_features(blocks: Column, at: Column) -> list[Column]:
    """A missing neighbour has zeros."""
    around = [get(blocks, at + step) for step in (0, -1, 1)]
    values = [
        block[name] for block in around for name in ("zone", "words", "link_density")
    ]
    return [
        coalesce(value.cast("double"), lit(0.0))
        for value in (*values, around[0].headline)
    ]
