"""The relational model behind the dashboards, and its five foreign keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from postlens.operators import audits, authors
from postlens.operators.audits import ForeignKey
from postlens.operators.enrichment import (
    Assignments,
    attach_location,
    attach_topic,
    join_latest_rows,
)
from postlens.operators.ranking import get_latest_rows
from postlens.operators.replies import select_replies, join_parent_posts
from postlens.operators.scoring import filter_scored_rows
from postlens.schema import CREATED_AT, POST_KEY


@dataclass(frozen=True)
class ServingModel:
    """The five serving tables. Field names match the database table names."""

    users: DataFrame
    ubicaciones: DataFrame
    temas_conversacion: DataFrame
    sentimientos: DataFrame
    tuits: DataFrame

    def validate(self) -> None:
        """Raise ``IntegrityError`` unless primary keys are unique and all foreign keys resolve."""
        foreign_keys = {
            "author": ForeignKey("user_id", self.users.select("id")),
            "parent": ForeignKey("in_reply_to", self.tuits.select(*POST_KEY)),
            "location": ForeignKey("location_id", self.ubicaciones.select("id")),
            "topic": ForeignKey(
                "id_tema_conversacion", self.temas_conversacion.select("id")
            ),
            "sentiment": ForeignKey(
                "id_sentimiento", self.sentimientos.select("row_no")
            ),
        }
        primary_keys = {"sentimientos": ["row_no"], "tuits": POST_KEY}
        audits.assert_no_violations(
            audits.find_foreign_key_violations(self.tuits, foreign_keys),
            *(
                audits.find_key_violations(df, primary_keys.get(name, ["id"]), name)
                for name, df in vars(self).items()
            ),
        )


def serving_model(
    posts: DataFrame, sentiments: DataFrame, assignments: Assignments
) -> ServingModel:
    """Build the model from stored rows. Orphaned foreign keys become null; no post is dropped."""
    return ServingModel(
        users=authors.users(posts),
        ubicaciones=assignments.locations.withColumnRenamed("location_id", "id"),
        temas_conversacion=assignments.topics.withColumnRenamed(
            "id_tema_conversacion", "id"
        ),
        sentimientos=sentiments,
        tuits=_build_fact_table(get_latest_rows(posts), sentiments, assignments),
    )


def _build_fact_table(
    posts: DataFrame, sentiments: DataFrame, assignments: Assignments
) -> DataFrame:
    # Resolve parents using only ids, so the text column is shuffled only for deduplication.
    parent_ids = join_parent_posts(select_replies(posts), posts, how="inner").select(
        *POST_KEY, "parent_id"
    )
    sentiment_ids = sentiments.select(
        *POST_KEY, "row_no", col("row_no").alias("id_sentimiento")
    )
    enriched = (
        join_latest_rows(
            posts, assignments.post_locations, assignments.post_topics, sentiment_ids
        )
        .join(parent_ids, [*POST_KEY], "left")
        .transform(attach_location, assignments.locations)
        .transform(attach_topic, assignments.topics)
    )
    return enriched.select(
        *POST_KEY,
        "user_id",
        CREATED_AT,
        "text",
        col("parent_id").alias("in_reply_to"),
        when(isnotnull("location_name"), col("location_id")).alias("location_id"),
        when(isnotnull("topic"), col("id_tema_conversacion")).alias(
            "id_tema_conversacion"
        ),
        "id_sentimiento",
    )


def relation_audit(
    posts: DataFrame,
    responses: DataFrame,
    assignments: Assignments,
    known_users: DataFrame,
) -> DataFrame:
    """Audit the five foreign keys in the inputs, before ``serving_model`` repairs them.

    ``responses`` are scored rows. A post's sentiment key is broken if all its responses are errors.
    """
    response_keys = responses.select(
        *POST_KEY, "row_no", col("id").alias("response_to")
    )
    latest_posts = get_latest_rows(posts)
    enriched = join_latest_rows(
        latest_posts, assignments.post_locations, assignments.post_topics, response_keys
    )
    foreign_keys = {
        "author": ForeignKey("user_id", known_users.select("id")),
        "parent": ForeignKey("in_reply_to", posts.select(*POST_KEY)),
        "location": ForeignKey(
            "location_id", assignments.locations.select("location_id")
        ),
        "topic": ForeignKey(
            "id_tema_conversacion", assignments.topics.select("id_tema_conversacion")
        ),
        "sentiment": ForeignKey(
            "response_to", filter_scored_rows(responses).select(*POST_KEY)
        ),
    }
    return audits.audit_foreign_keys(enriched, foreign_keys)
