"""Archive pages as WARC records, deduplicating identical payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    map_from_arrays,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

from postlens.llm.tables import join_narrow, sanitize_text, with_group_aggregates
from postlens.llm.warc_source import read_warc
from postlens.sources.workspace import scratch_tables, materialize

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Profile URI that the WARC standard defines for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest of ``content`` as uppercase Base32 (RFC 4648)."""
    chunks = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def build_page_records(
    pages: DataFrame, date: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one record per row of ``pages`` (page_id, url, html), ready for ``write_warc``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the rest become revisit records that refer to it. ``date`` is
    an ISO 8601 timestamp in UTC.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Revisits never refer
    to a null id. Duplicate rows produce identical records. Other columns are ignored.
    """
    payload = sanitize_text("html").cast("binary")
    page_id = col("page_id")
    page_key = struct(page_id, unhex(sha2(payload, 256)).alias("content")).alias("page")
    with scratch_tables(pages.sparkSession) as save:
        candidates = pages.where(octet_length(payload) >= min_revisit_bytes).select(
            page_key
        )
        grouped = with_group_aggregates(
            save(candidates.select("page.*")),
            "content",
            "page_id",
            first=F.min(page_id),
        )
        duplicates = grouped.where(~page_id.eqNullSafe(col("first")))
        duplicates = duplicates.select(
            struct(page_id, "content").alias("page"), "first"
        ).distinct()
        revisits = materialize(duplicates, "revisits")

    def build_record_id(id_col: Column) -> Column:
        digest = md5(to_json(struct(id_col.alias("id"), "page.content")))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    original_id = col("first")
    is_revisit = col("first").isNotNull()
    other_headers = {
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": col("page.page_id"),
        "Refers-To-Page-ID": original_id,
        "Payload-Length": octet_length("payload"),
    }
    payloads = pages.select(page_key, "url", payload.alias("payload"))
    return join_narrow(payloads, revisits, "page", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id(col("page.page_id")).alias("record_id"),
        lit(date).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, build_record_id(original_id)).alias("refers_to"),
        concat(lit("sha1:"), sha1_base32(col("payload"))).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(
            lit(list(other_headers)),
            array([value.cast("string") for value in other_headers.values()]),
        ).alias("other_headers"),
        lit(_HTTP_HEAD).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read per-page metadata from an archive of ``build_page_records`` output.

    The columns are page_id, payload_bytes, payload_digest, record_type and refers_to (a page id).
    Size and digest are recomputed from the payload for responses and read from the headers for
    revisits.
    """
    headers = col("other_headers")
    record_type = col("record_type")

    def select_metadata(records: DataFrame, size: Column, digest: Column) -> DataFrame:
        return records.select(
            headers["page-id"].cast("bigint").alias("page_id"),
            size.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            record_type,
            headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
        )

    responses = read_warc(spark, path, record_type == "response")
    revisits = read_warc(spark, path, record_type == "revisit", payloads=False)
    return select_metadata(
        responses, octet_length("payload"), sha1_base32(col("payload"))
    ).union(
        select_metadata(
            revisits,
            headers["payload-length"],
            substring_index("payload_digest", ":", -1),
        )
    )
