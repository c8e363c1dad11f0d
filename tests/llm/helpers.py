"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from postlens.queries.specifications import get_reference_sql
from tests.helpers import assert_same_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def generate_prose(seed, num_words=80):
    """Generate a text of random words that the quality rules treat as ordinary prose."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeghinorstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Build a documents DataFrame from ``texts``, with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def read_parquet_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_reference_sql(spark, query, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    assert_same_table(query(spark, str(data_dir)).toArrow(), expected)
