"""Top-N reports on each company's hashtags, words, mentioned accounts and authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, explode, isnotnull

from postlens.functions.text import extract_content_words, distinct_hashtags, mentions
from postlens.operators.ranking import get_latest_rows, top_n_per_group
from postlens.operators.skew import join_dimension
from postlens.reports import measures


def top_hashtags(posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top hashtags by post count, with distinct author count and mean polarity."""
    hashtag_stats = (
        posts.withColumn("hashtag", explode(distinct_hashtags("hashtags")))
        .groupBy("company", "hashtag")
        .agg(measures.posts(), measures.authors(), measures.mean_polarity())
    )
    return top_n_per_group(
        hashtag_stats, ["company"], [desc("posts"), "hashtag"], top_n
    )


def top_mentions(stored_posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top mentioned handles by post count, with distinct author count.

    Takes stored rows so that deduplication shuffles only the extracted handles, not the text.
    """
    mention_stats = (
        get_latest_rows(stored_posts.withColumn("mentions", mentions("text")))
        .withColumn("handle", explode("mentions"))
        .groupBy("company", "handle")
        .agg(measures.posts(), measures.authors())
    )
    return top_n_per_group(mention_stats, ["company"], [desc("posts"), "handle"], top_n)


def sentiment_words(posts: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top words by post count for each sentiment label."""
    word_counts = (
        posts.where(isnotnull("Sentimiento"))
        .withColumn("word", explode(array_distinct(extract_content_words("text"))))
        .groupBy("company", "Sentimiento", "word")
        .agg(measures.posts())
    )
    return top_n_per_group(
        word_counts, ["company", "Sentimiento"], [desc("posts"), "word"], top_n
    )


def top_authors(posts: DataFrame, companies: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top authors by total engagement, excluding the company's official account."""
    author = col("user_id")
    author_stats = (
        join_dimension(posts, companies, "company")
        .where(author.isNotNull() & ~author.eqNullSafe(col("official_user_id")))
        .groupBy("company", author)
        .agg(
            measures.posts(),
            F.sum(measures.engagement()).alias("engagement"),
            measures.mean_polarity(),
        )
    )
    return top_n_per_group(
        author_stats, ["company"], [desc("engagement"), author], top_n
    )
