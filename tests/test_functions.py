"""Test column expressions against explicit examples and pure-Python reference implementations."""

import csv
import io
import math
import unicodedata
from datetime import date, datetime, timezone

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from postlens.functions import csv_fields, sentiment, text, times
from tests.helpers import make_df


def evaluate(spark, expression, values, ddl="x STRING"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return make_df(spark, rows, ddl).select(expression).toArrow()[0].to_pylist()


def assert_cases(spark, expression, cases, ddl="x STRING"):
    assert dict(zip(cases, evaluate(spark, expression, cases, ddl))) == cases


SCORES_DDL = "positive DOUBLE, neutral DOUBLE, negative DOUBLE"


def test_sentiment_label_at_threshold_boundaries(spark):
    cases = {
        (0.9, 0.05, 0.05): "Positivo",
        (0.85, 0.1, 0.05): "Positivo",
        (0.8, 0.15, 0.05): "Neutral",
        (0.7, 0.1, 0.0): "Positivo",
        (0.69, 0.1, 0.0): "Neutral",
        (0.8125, 0.0625, 0.125): "Neutral",
        (0.0, 1.0, 0.0): "Neutral",
        (0.5, 0.0, 0.5): "Neutral",
        (0.25, 0.125, 0.625): "Neutral",
        (0.25, 0.1, 0.65): "Negativo",
        (0.0, 0.0, 1.0): "Negativo",
        (None, 0.0, 1.0): None,
        (math.nan, 0.0, 0.0): None,
        (0.0, 0.0, math.inf): None,
    }
    assert_cases(
        spark, sentiment.sentiment_label(*sentiment.score_columns()), cases, SCORES_DDL
    )


def test_sentiment_thresholds_are_configurable(spark):
    label = sentiment.sentiment_label(
        *sentiment.score_columns(), sentiment.LOOSER_THRESHOLDS
    )
    assert_cases(spark, label, {(0.8125, 0.0625, 0.125): "Positivo"}, SCORES_DDL)


def test_polarity_adds_neutral_score_last(spark):
    cases = {
        (0.0, 1.0, 0.0): 1.0,
        (0.85, 0.1, 0.05): 0.8999999999999999,
        (0.25, 0.1, 0.65): -0.30000000000000004,
    }
    assert_cases(
        spark, sentiment.polarity(*sentiment.score_columns()), cases, SCORES_DDL
    )


def test_clean_text(spark):
    cases = {
        "¡Año genial! \U0001f600 #IA @ana": "Año genial  #IA @ana",
        'a*b "c" it\'s': "ab c its",
        "https://x.example/a?b=1&c=2": "https://x.example/ab1c2",
        "I+D &amp; 50%": "ID amp 50%",
        "uno\n\ndos\r\ttres": "uno  dos\r\ttres",
        "ok\N{HEAVY BLACK HEART}\N{VARIATION SELECTOR-16}": "ok",
        "e\N{COMBINING ACUTE ACCENT}": "e",
        "\U0001f600": "",
        None: None,
    }
    assert_cases(spark, text.clean_text("x"), cases)


def test_strip_symbols_matches_python_on_unicode_3_2_characters(spark):
    # Java and Python support different Unicode versions, but both cover all of version 3.2.
    get_category = unicodedata.ucd_3_2_0.category
    characters = "".join(
        c for c in map(chr, range(0x30000)) if get_category(c) not in ("Cn", "Cs")
    )
    expected = "".join(
        c for c in characters if c.isalnum() or c.isspace() or c in "#@/:%.,_-"
    )
    assert evaluate(spark, text.strip_symbols("x"), [characters]) == [expected]


@given(st.lists(st.text(), min_size=30, max_size=60))
def test_clean_text_is_idempotent(spark, texts):
    cleaned = text.clean_text("x")
    assert all(evaluate(spark, text.clean_text(cleaned) == cleaned, texts))


def test_extracts_words_mentions_and_hashtags(spark):
    assert_cases(
        spark, text.words("x"), {"AÑO_2024, x² año": ["año", "2024", "x²", "año"]}
    )
    assert_cases(spark, text.words("x"), {" ": []})
    post_text = "@anna #tags HTTP://link.example buen,días\xa0#otro a#dentro"
    assert_cases(
        spark, text.extract_content_words("x"), {post_text: ["buen", "días", "dentro"]}
    )
    mention_text = "@Ana@no a@mail.example ñ@bo_1 @ana @"
    assert_cases(spark, text.mentions("x"), {mention_text: ["ana", "bo_1"]})
    tags = [["IA", None, "", "ia", "Año", "ano"]]
    actual = evaluate(spark, text.distinct_hashtags("x"), tags, "x ARRAY<STRING>")
    assert actual == [["ia", "año", "ano"]]


def test_parse_timestamp_requires_exact_format(spark):
    cases = {
        "2024-03-01 01:00:00+02:00": datetime(2024, 2, 29, 23, tzinfo=timezone.utc),
        "2024-03-01 01:00:00": None,
        "2024-03-01T01:00:00+00:00": None,
        "2023-02-30 08:00:00+00:00": None,
        "hace 2 h": None,
    }
    assert_cases(spark, times.parse_timestamp("x"), cases)


def test_timestamp_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Madrid"})
    # The first two timestamps are both 02:30 local time in Madrid because DST ends between them.
    cases = {
        "2024-10-27 00:30:00+00:00": date(2024, 10, 27),
        "2024-10-27 01:30:00+00:00": date(2024, 10, 27),
        "1969-12-31 23:59:59+00:00": date(1969, 12, 31),
        None: None,
    }
    parsed = times.parse_timestamp("x")
    assert_cases(spark, times.utc_day(parsed), cases)
    assert evaluate(spark, times.format_timestamp(parsed), cases) == list(cases)


def test_builds_search_query_for_previous_day(spark):
    search_query = times.build_search_query(lit("Acme Co"), times.previous_day("x"))
    assert_cases(spark, search_query, {"2024-03-01": "Acme Co until:2024-02-29"})


def test_parses_id_and_counter_fields(spark):
    shared_cases = {"1790000000000000123": 1790000000000000123, "007": 7}
    shared_cases |= dict.fromkeys(
        ["1.79e+18", "N/A", "", " 1", "1\n", "-1", "9" * 19, "1.5", "٣"]
    )
    assert_cases(spark, csv_fields.parse_id("x"), {**shared_cases, "120.0": None})
    assert_cases(spark, csv_fields.parse_counter("x"), {**shared_cases, "120.0": 120})


def test_parses_and_formats_hashtag_lists(spark):
    cases = {
        "['a', 'año']": ["a", "año"],
        **dict.fromkeys(["N/A", "[]", "['a", "['a','b']"]),
    }
    assert_cases(spark, csv_fields.parse_hashtags("x"), cases)
    tags = [["a", None, "a"], [None], [], None]
    actual = evaluate(spark, csv_fields.format_hashtags("x"), tags, "x ARRAY<STRING>")
    assert actual == ["['a', 'a']", "N/A", "N/A", "N/A"]


@given(
    st.lists(
        st.lists(st.text('a*"\n\r\\ '), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_split_record_round_trips_python_csv_writer_output(spark, rows):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter="*").writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(spark, csv_fields.split_record(col("x")), map(to_csv_record, rows))
        == rows
    )


def test_split_record_does_not_truncate_long_fields(spark):
    record = 'a*"' + 'x""' * 200_000 + '"'
    assert evaluate(spark, csv_fields.split_record(col("x")), [record]) == [
        ["a", 'x"' * 200_000]
    ]
