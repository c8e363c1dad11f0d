"""Inputs and settings shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from postlens.classifiers import Classifier, term_classifier
from postlens.operators import scoring
from postlens.operators.collection import CollectionRules
from postlens.operators.enrichment import (
    Assignments,
    attach_location,
    attach_topic,
    join_latest_rows,
)
from postlens.operators.ranking import get_latest_rows
from postlens.schema import PRUNED_PAGES_SCHEMA, POST_KEY
from postlens.sources.archive import Archive
from postlens.sources.layout import StorageLayout
from postlens.sources.workspace import new_scratch_path

# This company's name also appears in unrelated handles, so its official handle is allowlisted.
COLLECTION_RULES = CollectionRules(
    namesake_term="ondrela", allowed_handles=("ondrelanews",)
)


def create_run_layout(spark: SparkSession) -> StorageLayout:
    """Create a layout with an empty storage root for a single run."""
    return StorageLayout(new_scratch_path(spark, "root"))


class Inputs(Archive):
    """An archive's tables, plus the derived views that most queries use as input."""

    def classifier(self) -> Classifier:
        """Build a classifier from the archived term weights."""
        return term_classifier(self["model_terms"])

    def page_outlines(self) -> DataFrame:
        """Read the search pages with a pruned schema that omits text and engagement counts."""
        return self.read("search_pages", PRUNED_PAGES_SCHEMA)

    def assignments(self) -> Assignments:
        """Return the posts' location and topic assignments with their lookup tables."""
        table_names = ("post_locations", "post_topics", "locations", "topics")
        return Assignments(**{name: self[name] for name in table_names})

    def responses(self) -> DataFrame:
        """Parse every external classifier response into a scored row."""
        return scoring.parse_responses(self["model_outputs"])

    def sentiments(self) -> DataFrame:
        """Return the sentiment of every valid response."""
        return scoring.build_sentiment_table(self.responses())

    def current_scores(self) -> DataFrame:
        """Return the latest valid scores for each post."""
        return get_latest_rows(scoring.filter_scored_rows(self.responses()))

    def current_sentiments(self) -> DataFrame:
        """Return the latest sentiment for each scored post."""
        # Add labels after deduplication: numeric columns allow a hash aggregate, strings force a sort.
        return scoring.with_sentiment(self.current_scores()).drop("row_no")

    def current_posts(self) -> DataFrame:
        """Return the latest row for each post."""
        return get_latest_rows(self["posts"])

    def rated_posts(self) -> DataFrame:
        """Return the latest row for each post with its latest sentiment, or null if unscored."""
        return self.current_posts().join(self.current_sentiments(), [*POST_KEY], "left")

    def with_topics(self, posts: DataFrame) -> DataFrame:
        """Add the id and name of each post's topic."""
        return attach_topic(
            join_latest_rows(posts, self["post_topics"]), self["topics"]
        )

    def with_locations(self, posts: DataFrame) -> DataFrame:
        """Add the id, name and country of each post's location."""
        return attach_location(
            join_latest_rows(posts, self["post_locations"]), self["locations"]
        )
