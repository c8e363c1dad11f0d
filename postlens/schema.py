"""Column names, schemas and constants for the tables shared between jobs."""

# A post that mentions two companies is stored once per company, so its id alone is not unique.
POST_KEY = ("company", "id")

# The 15 columns of a collected post, in raw file order.
POST_TYPES = {
    "user_id": "BIGINT",
    "username": "STRING",
    "id": "BIGINT",
    "created_at_datetime": "TIMESTAMP",
    "text": "STRING",
    "lang": "STRING",
    "reply_count": "BIGINT",
    "retweet_count": "BIGINT",
    "favorite_count": "BIGINT",
    "view_count": "BIGINT",
    "location": "STRING",
    "hashtags": "ARRAY<STRING>",
    "in_reply_to": "BIGINT",
    "quote": "STRING",
    "quote_count": "BIGINT",
}
POST_COLUMNS = tuple(POST_TYPES)
POST_VALUE_COLUMNS = tuple(name for name in POST_COLUMNS if name not in POST_KEY)
CREATED_AT = "created_at_datetime"

# Classifier classes, in the order their scores are output, and the labels shown in reports.
SENTIMENT_CLASSES = ("positive", "neutral", "negative")
POSITIVE, NEUTRAL, NEGATIVE = LABELS = ("Positivo", "Neutral", "Negativo")

# Placeholders for missing values (raw files and reports) and for totals (reports).
MISSING_VALUE = "N/A"
ALL = "ALL"

POST_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in POST_TYPES.items())
COMPANY_POSTS_SCHEMA = f"company STRING, {POST_SCHEMA}"

# ``row_no`` is the arrival order within a table; the latest row for a post takes precedence.
STORED_POSTS_SCHEMA = f"row_no BIGINT, {COMPANY_POSTS_SCHEMA}"
_ENRICHMENT_FIELDS = "location_id BIGINT, location_name STRING, id_tema_conversacion BIGINT, topic STRING"
PROCESSED_POSTS_SCHEMA = f"{STORED_POSTS_SCHEMA}, {_ENRICHMENT_FIELDS}"
ENRICHED_POSTS_SCHEMA = ", ".join(
    [
        "company STRING, id BIGINT, row_no BIGINT",
        *(f"{name} {POST_TYPES[name]}" for name in POST_VALUE_COLUMNS),
        "location_id BIGINT, id_tema_conversacion BIGINT",
    ]
)

_POST_REFERENCE_FIELDS = "row_no BIGINT, company STRING, id BIGINT"
SENTIMENT_FIELDS = "Sentimiento STRING, Polaridad DOUBLE"
SERVING_POSTS_SCHEMA = ", ".join(
    [
        "company STRING, id BIGINT",
        *(f"{name} {POST_TYPES[name]}" for name in POST_VALUE_COLUMNS),
        f"{_ENRICHMENT_FIELDS}, {SENTIMENT_FIELDS}",
    ]
)
SENTIMENTS_SCHEMA = f"{_POST_REFERENCE_FIELDS}, {SENTIMENT_FIELDS}"
MODEL_OUTPUTS_SCHEMA = (
    f"{_POST_REFERENCE_FIELDS}, raw ARRAY<ARRAY<STRUCT<label STRING, score DOUBLE>>>"
)
POST_LOCATIONS_SCHEMA = f"{_POST_REFERENCE_FIELDS}, location_id BIGINT"
POST_TOPICS_SCHEMA = f"{_POST_REFERENCE_FIELDS}, id_tema_conversacion BIGINT"

SEARCH_PAGES_SCHEMA = """
    crawl_id STRING, company STRING, page_no BIGINT, fetched_at TIMESTAMP,
    posts ARRAY<STRUCT<
        id BIGINT, user STRUCT<id BIGINT, screen_name STRING, location STRING>,
        created_at_datetime STRING, text STRING, lang STRING, reply_count BIGINT,
        retweet_count BIGINT, favorite_count BIGINT, view_count BIGINT, hashtags ARRAY<STRING>,
        in_reply_to BIGINT, quote STRING, quote_count BIGINT>>
"""
# Only the fields needed for crawl monitoring. Spark can't prune fields inside array functions.
PRUNED_PAGES_SCHEMA = """
    crawl_id STRING, company STRING, page_no BIGINT, fetched_at TIMESTAMP,
    posts ARRAY<STRUCT<id BIGINT, user STRUCT<screen_name STRING>, lang STRING>>
"""

CSV_RECORDS_SCHEMA = "record_no BIGINT, path STRING, record STRING"
HAND_LABELS_SCHEMA = "id BIGINT, company STRING, label STRING"
USERS_SCHEMA = "id BIGINT, username STRING, seen_at TIMESTAMP"
COMPANIES_SCHEMA = "company STRING, keyword STRING, official_user_id BIGINT"
LOCATIONS_SCHEMA = "location_id BIGINT, location_name STRING, country STRING"
TOPICS_SCHEMA = "id_tema_conversacion BIGINT, topic STRING"
MODEL_TERMS_SCHEMA = "term STRING, positive INT, neutral INT, negative INT"
