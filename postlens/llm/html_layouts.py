"""Synthetic training data for the block classifier, for users without their own labelled pages.

Pages are assembled from typical site sections with plausible word counts and link densities, both
with and without semantic markup.
"""

import random
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postlens.llm.html_blocks import ARTICLE, CORE, FLAT, FURNITURE, MARGIN, OUTSIDE


class _SectionSpec(NamedTuple):
    """A page section's label and (min, max) ranges for block count, word count and link density."""

    blocks: tuple[int, int]
    words: tuple[int, int]
    link_density: tuple[float, float]
    content: bool = False
    headline: bool = False


_MENU = _SectionSpec((2, 6), (1, 3), (1, 1))
_LINK_LIST = _SectionSpec((1, 4), (2, 14), (0.75, 1))
_NOTICE = _SectionSpec((1, 1), (3, 40), (0, 0))
_SMALL_PRINT = _SectionSpec((1, 2), (3, 30), (0, 0.5))
_COMMENTS = _SectionSpec((1, 5), (2, 70), (0, 0))
_SITE_NAME = _SectionSpec((1, 1), (1, 6), (0, 0), headline=True)
_HEADLINE = _SectionSpec((1, 1), (1, 16), (0, 0), content=True, headline=True)
_PARAGRAPHS = _SectionSpec((1, 4), (12, 220), (0, 0), content=True)
_LONG_PROSE = _SectionSpec((1, 3), (75, 220), (0, 0.2), content=True)
_LINKED_PROSE = _SectionSpec((1, 2), (6, 90), (0, 0.6), content=True)
_SHORT_LINES = _SectionSpec((1, 3), (1, 12), (0, 0), content=True)


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 300, seed: int = 0
) -> DataFrame:
    """Generate one row per page with a ``blocks`` array, whose ``content`` field is the label."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.table(
            {"blocks": [list(_generate_page_blocks(rng)) for _ in range(num_pages)]}
        )
    )


def _generate_page_blocks(rng: random.Random) -> Iterator[dict]:
    inner_zone, outer_zone = rng.choice(
        [(ARTICLE, OUTSIDE), (CORE, MARGIN), (FLAT, FLAT)]
    )

    def sample_boilerplate(*candidates: _SectionSpec) -> list[tuple[_SectionSpec, int]]:
        sections = rng.choices(candidates, k=rng.randint(0, 3))
        return [(section, rng.choice([FURNITURE, outer_zone])) for section in sections]

    content_sections = [_PARAGRAPHS, _LINKED_PROSE, _SHORT_LINES]
    body = [
        (section, inner_zone)
        for section in rng.choices(content_sections, k=rng.randint(1, 3))
    ]
    for inline_boilerplate in ((_NOTICE, FURNITURE), (_LINK_LIST, inner_zone)):
        if rng.random() < 0.3:
            body.insert(rng.randint(0, len(body)), inline_boilerplate)
    # On a page without article markup, some content may fall outside the main container.
    overflow = (
        [(_LONG_PROSE, outer_zone)]
        if outer_zone == MARGIN and rng.random() < 0.3
        else []
    )
    for section, zone in [
        *[(_SITE_NAME, FURNITURE)] * rng.randint(0, 1),
        *sample_boilerplate(_MENU, _NOTICE),
        (_HEADLINE, rng.choice([inner_zone, outer_zone])),
        *body,
        *overflow,
        *sample_boilerplate(_COMMENTS, _LINK_LIST, _NOTICE, _SMALL_PRINT),
    ]:
        for _ in range(rng.randint(*section.blocks)):
            yield {
                "words": rng.randint(*section.words),
                "link_density": rng.uniform(*section.link_density),
                "headline": section.headline,
                "zone": zone,
                "content": section.content,
            }
