"""Test the persisted output of batch jobs after an initial run, a rerun and a failure."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, transform, when

from postlens import schema
from postlens.operators.backfill import append_posts
from postlens.operators.collection import CollectionRules
from postlens.operators.companies import union_companies
from postlens.plans import collect, end_to_end, score, upsert
from postlens.sources.archive import restore_pages
from postlens.sources.raw_csv import RawZone
from postlens.sources.serving import CatalogStore
from tests.helpers import (
    at,
    read_csv_rows,
    entry,
    get_file_mtimes,
    make_df,
    keyword_classifier,
    killed_after,
    with_row_numbers,
    page,
    response,
    collect_sorted_rows,
    make_stored_posts,
)

RULES = CollectionRules()
LONG_ID = 1790000000000000123


def pages(spark, *page_rows):
    return make_df(spark, page_rows, schema.SEARCH_PAGES_SCHEMA)


def with_malformed_texts(pages_df):
    """Return pages that raise an error when post text is evaluated, failing a job at write time."""
    failing_text = when(col("page_no") > 0, raise_error("made-up failure")).cast(
        "string"
    )
    failing_posts = transform(
        "posts", lambda post: post.withField("text", failing_text)
    )
    return pages_df.repartition(1).withColumn("posts", failing_posts)


def write_raw(spark, layout, rows):
    RawZone(spark, layout.raw).replace(make_stored_posts(spark, rows).coalesce(1))


def rejects(spark, layout, job, *columns):
    return collect_sorted_rows(spark.read.parquet(layout.rejects(job)), *columns)


def test_collect_applies_custom_rules_and_overwrites_datasets(spark, layout):
    write_raw(
        spark,
        layout,
        [{"id": 9, "company": name} for name in ("acme", "quiet", "other")],
    )
    entries = [
        entry(1, lang="hi"),
        entry(2, lang="xx"),
        entry(3, handle="myACMEfan"),
        entry(4, handle="ACMEnews"),
        entry(5, handle=None),
    ]
    restore_pages(
        pages(spark, page(1, entries), page(1, [], "c2", "quiet")), layout.landing
    )
    collect.collect_posts(
        spark, layout, CollectionRules(("xx",), "Acme", ("AcmeNews",))
    )

    saved_df = RawZone(spark, layout.raw).read(["acme", "quiet", "other"])
    assert collect_sorted_rows(saved_df, "company", "id") == [
        ("acme", 1),
        ("acme", 4),
        ("acme", 5),
        ("other", 9),
    ]


def test_collect_fails_on_malformed_json(spark, layout):
    Path(layout.landing).mkdir(parents=True)
    Path(layout.landing, "cut-off.json").write_text(
        '{"crawl_id": "made up", "posts": [{"id"'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        collect.collect_posts(spark, layout, RULES)


def test_load_quarantines_malformed_records(spark, layout):
    write_raw(spark, layout, [{"id": 1}, {"id": 2, "company": "unlisted"}])
    Path(layout.raw, "acme", "extra.csv").write_text("made*up*scrap\n")

    assert collect_sorted_rows(
        collect.load_raw_posts(spark, layout, ["acme", "absent"]), "id"
    ) == [(1,)]
    [(path, record)] = rejects(spark, layout, "raw_posts", "path", "record")
    assert path.endswith("raw/acme/extra.csv") and record == "made*up*scrap"


def test_company_datasets_are_unioned_by_column_name(spark):
    datasets = {
        "a": make_df(spark, [(1,), (1,)], "id INT"),
        "b": make_df(spark, [("x",)], "t STRING"),
    }
    combined = collect_sorted_rows(union_companies(datasets), "company", "id", "t")
    assert combined == [("a", 1, None), ("a", 1, None), ("b", None, "x")]


def test_append_preserves_duplicates_and_history_schema(spark):
    history_df = make_df(spark, [(1,)], "id INT")
    new_df = make_df(spark, [(0, 1)], "pos INT, id INT")
    assert collect_sorted_rows(append_posts(history_df, new_df)) == [(1,), (1,)]


def test_resume_preserves_long_ids_and_recovers_from_failure(spark, layout):
    companies = make_df(
        spark, [("acme", "Acme"), ("idle", "Idle")], schema.COMPANIES_SCHEMA
    )
    write_raw(
        spark, layout, [{"id": 1, "in_reply_to": LONG_ID}, {"id": 2, "company": "idle"}]
    )
    Path(layout.raw, "acme", "extra.csv").write_text("made*up*scrap\n")
    pages_df = pages(spark, page(1, [entry(LONG_ID)]))
    mtimes_before = get_file_mtimes(layout.raw)

    with pytest.raises(Exception, match="made-up failure"):
        collect.resume_collection(
            with_malformed_texts(pages_df), companies, layout, RULES
        )
    assert get_file_mtimes(layout.raw) == mtimes_before

    idle_mtimes = get_file_mtimes(Path(layout.raw, "idle"))
    collect.resume_collection(pages_df, companies, layout, RULES)
    saved_df = RawZone(spark, layout.raw).read(["acme"])
    assert collect_sorted_rows(saved_df, "id", "in_reply_to") == [
        (1, LONG_ID),
        (LONG_ID, None),
    ]
    assert get_file_mtimes(Path(layout.raw, "idle")) == idle_mtimes
    assert rejects(spark, layout, "resume", "record") == [("made*up*scrap",)]


def test_resume_after_crash_between_companies_does_not_duplicate_posts(spark, layout):
    companies = make_df(
        spark, [("acme", "Acme"), ("zeta", "Zeta")], schema.COMPANIES_SCHEMA
    )
    write_raw(spark, layout, [{"id": 1}, {"id": 1, "company": "zeta"}])
    pages_df = pages(spark, page(1, [entry(2)]), page(1, [entry(2)], "c2", "zeta"))
    with killed_after(1):
        collect.resume_collection(pages_df, companies, layout, RULES)
    assert RawZone(spark, layout.raw).read(["acme", "zeta"]).count() == 3

    row_counts = collect.resume_collection(pages_df, companies, layout, RULES)
    assert (
        collect_sorted_rows(row_counts, "rows_before", "rows_added", "rows_after")
        == [(1, 1, 2)] * 2
    )


def test_scoring_exports_one_file_per_company(spark, layout):
    texts = [(1, "good"), (1, "bad"), (2, None), (3, "reject"), (None, "good")]
    write_raw(spark, layout, [{"id": post_id, "text": text} for post_id, text in texts])
    for _ in range(2):
        result = score.score_datasets(
            spark, layout, ["acme", "idle"], keyword_classifier()
        )

    exported_paths = sorted(Path(layout.sentiments).iterdir())
    assert [path.name for path in exported_paths] == [
        "acme_sentiments.csv",
        "idle_sentiments.csv",
    ]
    header, *records = read_csv_rows(exported_paths[0])
    assert header == result.columns
    assert [(record[0], record[-2]) for record in records] == [
        ("1", "Positivo"),
        ("1", "Negativo"),
    ]
    assert rejects(spark, layout, "scored_datasets", "id") == [(2,), (3,)]

    write_raw(spark, layout, [{"id": 1, "text": "crash"}])
    with pytest.raises(Exception, match="made-up breakdown"):
        score.score_datasets(spark, layout, ["acme"], keyword_classifier())
    assert read_csv_rows(exported_paths[0]) == [header, *records]


def test_scoring_can_export_multiple_part_files(spark, layout):
    rows = [{"id": n, "text": "good"} for n in range(40)]
    RawZone(spark, layout.raw).replace(make_stored_posts(spark, rows).repartition(4))
    result = score.score_datasets(
        spark, layout, ["acme"], keyword_classifier(), export="parts"
    )
    parts = [
        read_csv_rows(Path(layout.sentiments, name))
        for name in get_file_mtimes(layout.sentiments)
    ]
    assert len(parts) > 1 and all(part[0] == result.columns for part in parts)
    assert sorted(int(record[0]) for part in parts for record in part[1:]) == list(
        range(40)
    )


def test_trial_run_numbers_records_across_files(spark, layout):
    raw_zone = RawZone(spark, layout.raw)
    for batch_id, ids in (("a", (9, 8)), ("b", (7, 6))):
        raw_zone.append(
            make_stored_posts(spark, [{"id": n} for n in ids]).coalesce(1), batch_id
        )
    trial_df = score.score_trial(spark, layout, "acme", keyword_classifier(), rows=3)
    assert collect_sorted_rows(trial_df, "record_no", "id") == [(1, 9), (2, 8), (3, 7)]


def test_trial_run_respects_row_limit_and_overwrites_previous_output(spark, layout):
    first_rows = [
        {"id": 9, "text": "good"},
        {"id": None, "text": "bad"},
        {"id": 8, "text": ""},
    ]
    write_raw(
        spark, layout, [*first_rows, *({"id": n, "text": "later"} for n in range(5))]
    )
    score.score_trial(spark, layout, "acme", keyword_classifier())

    text_counter = spark.sparkContext.accumulator(0)
    score.score_trial(spark, layout, "acme", keyword_classifier(text_counter), rows=3)
    assert text_counter.value == 2
    [name] = get_file_mtimes(layout.sentiments)
    records = [
        (record[0], record[-2])
        for record in read_csv_rows(Path(layout.sentiments, name))
    ]
    assert name.startswith("acme/")
    assert records == [("id", "Sentimiento"), ("9", "Positivo"), ("", ""), ("8", "")]
    assert rejects(spark, layout, "trial", "id") == [(8,)]


def test_scoring_failures_and_invalid_responses_are_quarantined(spark, layout):
    posts = make_stored_posts(
        spark, [{"id": 1, "text": "good"}, {"id": 2, "text": "reject"}]
    )
    score.score_stored_texts(posts, layout, keyword_classifier())
    assert rejects(spark, layout, "scores", "id", "error") == [(2, "made-up rejection")]

    model_outputs = with_row_numbers(
        [{"id": 1, "raw": response(1.0, 0.0, 0.0)}, {"id": 2, "raw": []}]
    )
    score.load_sentiments(
        make_df(spark, model_outputs, schema.MODEL_OUTPUTS_SCHEMA), layout
    )
    assert rejects(spark, layout, "sentiments", "id") == [(2,)]


def test_score_missing_is_incremental_and_idempotent(spark, layout):
    sentiment_table = score.get_sentiment_table(spark, layout)
    sentiment_table.replace(
        make_df(spark, [(3, "acme", 1, "Neutral", 0.0)], schema.SENTIMENTS_SCHEMA)
    )
    texts = [(1, "crash"), (2, "crash"), (2, "good"), (3, None)]
    posts = make_stored_posts(
        spark, [{"id": post_id, "text": text} for post_id, text in texts]
    )
    text_counter = spark.sparkContext.accumulator(0)

    assert collect_sorted_rows(
        score.score_missing(posts, layout, keyword_classifier(text_counter)), "id"
    ) == [(2,)]
    assert score.score_missing(
        posts, layout, keyword_classifier(text_counter)
    ).isEmpty()
    assert text_counter.value == 1
    assert collect_sorted_rows(sentiment_table.read(), "row_no", "id") == [
        (3, 1),
        (4, 2),
    ]
    assert rejects(spark, layout, "unscored", "id") == [(3,)]


def test_upsert_posts_is_idempotent_and_preserves_table_on_failure(spark, layout):
    table = upsert.get_post_table(spark, layout)
    existing_rows = [{"id": post_id, "text": "old"} for post_id in (1, 2, LONG_ID)]
    upsert.initial_load(table, make_stored_posts(spark, existing_rows))
    pages_df = pages(
        spark, page(1, [entry(2, None), entry(3, "new"), entry(None, "nameless")])
    )

    merged = collect_sorted_rows(
        upsert.upsert_posts(pages_df, layout, RULES), "id", "text", "action"
    )
    assert merged == [
        (1, "old", "kept"),
        (2, None, "updated"),
        (3, "new", "inserted"),
        (LONG_ID, "old", "kept"),
    ]

    upsert.upsert_posts(pages_df, layout, RULES)
    with pytest.raises(Exception, match="made-up failure"):
        upsert.upsert_posts(with_malformed_texts(pages_df), layout, RULES)
    assert collect_sorted_rows(table.read(), "id", "text") == [
        row[:2] for row in merged
    ]
    assert rejects(spark, layout, "current_posts", "text") == [("nameless",)]


def test_late_arriving_post_does_not_overwrite_newer_username(spark, layout):
    def upsert_user(username, created_at):
        post = {"user_id": 7, "username": username, "created_at_datetime": created_at}
        return collect_sorted_rows(
            upsert.upsert_users(make_stored_posts(spark, [post]), layout)
        )

    assert upsert_user("first", at()) == [(7, "first", at(), "inserted")]
    assert upsert_user("second", at(days=2)) == [(7, "second", at(days=2), "updated")]
    assert upsert_user("second", at(days=2)) == [(7, "second", at(days=2), "kept")]
    assert upsert_user("between", at(days=1)) == [(7, "second", at(days=2), "kept")]


def test_brand_sentiment_pipeline_recovers_from_partial_run(spark, layout, monkeypatch):
    first_page = page(1, [entry(1, "bad"), entry(2, "reject"), entry(3, "\U0001f600")])
    page_rows = (
        first_page,
        first_page,
        page(2, [entry(1, "good!")]),
        page(1, [], "c2", "quiet"),
    )
    restore_pages(pages(spark, *page_rows), layout.landing)
    write_raw(spark, layout, [{"id": 9, "company": "quiet"}])
    store = CatalogStore(spark, layout.serving)

    def run_pipeline():
        return end_to_end.run_brand_sentiment_pipeline(
            spark, layout, store, RULES, keyword_classifier()
        )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(CatalogStore, "read")
        run_pipeline()

    assert collect_sorted_rows(run_pipeline()) == [("acme", "Positivo", 1, 1.0)]
    assert RawZone(spark, layout.raw).read(["acme", "quiet"]).count() == 7
    assert collect_sorted_rows(
        spark.read.parquet(layout.table("brand_sentiments")), "id"
    ) == [(1,)]
    assert collect_sorted_rows(store.read(end_to_end.BRAND_TABLE), "id", "text") == [
        (1, "good")
    ]
    assert rejects(spark, layout, "brand_sentiments", "id") == [(2,), (3,)]
