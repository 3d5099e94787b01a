"""WARC payload deduplication with revisit records, and resolution of revisits to their payloads.

Only headers are grouped by payload digest, and partial aggregation shuffles one header per digest
per partition, so even a payload shared by a third of all pages does not cause task skew.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.names import unique_column_name
from ledgerlake.llm.spans import let
from ledgerlake.llm.warc import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    locate_records,
    rewrite_archives,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.storage.scratch import materialize

NO_URL = "about:blank"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base 32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record per row from ``page_id``, ``url`` and ``html``, dropping other columns.

    The payload is the full page in UTF-8, or empty if ``html`` is null. A null or empty URL becomes
    ``about:blank``. Record ids are derived from content, so reruns write identical archives. Null
    ``page_id`` values and duplicate rows are preserved, and empty input yields empty output.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    base_records = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif(F.make_valid_utf8("url"), F.lit("")), F.lit(NO_URL)).alias(
            "url"
        ),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        payload.alias("payload"),
        _base32_sha1(payload).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
    )
    null_string = F.lit(None).cast("string")
    return base_records.withColumns(
        {
            "record_type": F.lit(RESPONSE),
            "record_id": _record_id("page_id", "url", "captured_at", "payload_digest"),
            "http_head": F.format_string(_HTTP_HEAD, "payload_bytes").cast("binary"),
            **dict.fromkeys(
                ["refers_to_id", "refers_to_url", "refers_to_date"], null_string
            ),
        }
    ).select(RECORD_SCHEMA.names)


def deduplicate(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Keep one response per distinct payload of at least ``min_bytes`` and make the rest revisits.

    The original is the response with the highest ``page_id`` (nulls lowest), then ``record_id``.
    The other responses, and revisits that refer to a different record, become revisits of it with
    new ids. Exact duplicates of the original remain responses, since a record cannot revisit itself.
    Different payloads with colliding digests are left unchanged. No records are dropped or added.

    If the duplicate digests are too large to broadcast, the join shuffles the records. For a crawl
    of that size, write the records as they are and use :func:`deduplicate_archives`.
    """
    checksum = F.when(F.col("record_type") == RESPONSE, F.xxhash64("payload"))
    records = records.select(RECORD_SCHEMA.names)
    originals = _select_originals(records.withColumn("checksum", checksum), min_bytes)
    updates = {
        name: F.when(_repeats(), value).otherwise(F.col(name))
        for name, value in _as_revisit().items()
    }
    return (
        lookup_join(records, originals, ["payload_digest"])
        .withColumns(updates)
        .select(RECORD_SCHEMA.names)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` and ``payload_bytes`` from the response with the same digest.

    Also adds ``original``, a struct of that response's ``page_id``, ``record_id``, ``url`` and
    ``captured_at``. It is null for responses and for revisits with no matching response. If several
    responses match, the one that :func:`deduplicate` would keep is used. ``records`` is scanned more
    than once, so it should be materialized.
    """
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = records.filter(is_revisit)
    responses = records.filter(~is_revisit)
    revisit_digests = materialize(revisits.select("payload_digest").distinct())
    response_col = unique_column_name("response", records)
    canonical = F.max(
        F.struct(_header().alias("original"), "payload_bytes", "payload")
    ).alias(response_col)
    referenced = lookup_join(
        responses, revisit_digests, ["payload_digest"], "left_semi"
    )
    originals = materialize(referenced.groupBy("payload_digest").agg(canonical))

    updates = {
        name: F.col(response_col)[name]
        for name in ("original", "payload_bytes", "payload")
    }
    resolved = (
        lookup_join(revisits, originals, ["payload_digest"])
        .withColumns(updates)
        .drop(response_col)
    )
    return responses.withColumn("original", F.lit(None)).unionByName(resolved)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> DataFrame:
    """Copy archives to a new directory, deduplicated as in :func:`deduplicate`, and list the copies.

    Payloads are never shuffled or staged, regardless of the number of duplicates: one pass reads
    the headers, and a second copies each file with its new revisits substituted. Requests, metadata,
    truncated responses and all other records are unchanged. An existing revisit with a different
    digest type is matched by the id of the response it refers to. Empty input yields empty output.
    """
    headers = _resolve_revisit_digests(materialize(locate_records(spark, source)))
    duplicates = lookup_join(
        headers, _select_originals(headers, min_bytes), ["payload_digest"], "inner"
    )
    updates = {**_as_revisit(), "replaced_id": F.col("record_id")}
    return rewrite_archives(
        source, duplicates.filter(_repeats()).withColumns(updates), target
    )


def _resolve_revisit_digests(headers: DataFrame) -> DataFrame:
    """Set each revisit's digest to that of the response it refers to, if present in ``headers``."""
    is_revisit = F.col("record_type") == REVISIT
    revisits = headers.filter(is_revisit)
    responses = headers.filter(~is_revisit)
    by_id = responses.groupBy(F.col("record_id").alias("refers_to_id"))
    digest_bounds = by_id.agg(
        F.min("payload_digest").alias("known"), F.max("payload_digest").alias("last")
    )
    unambiguous = materialize(
        digest_bounds.filter(F.col("known") == F.col("last")).drop("last")
    )
    matched = lookup_join(revisits, unambiguous, ["refers_to_id"])
    digest = F.coalesce("known", "payload_digest")
    return responses.unionByName(
        matched.withColumn("payload_digest", digest).drop("known")
    )


def _select_originals(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicated ``payload_digest`` with the header of the ``original`` to keep."""
    is_eligible = (F.col("record_type") == RESPONSE) & (
        F.col("payload_bytes") >= min_bytes
    )
    digests = headers.groupBy("payload_digest").agg(
        F.max(F.when(is_eligible, _header())).alias("original"),
        ((F.count("*") > 1) & (F.min("checksum") == F.max("checksum"))).alias(
            "repeated"
        ),
    )
    return materialize(digests.filter("repeated").drop("repeated"))


def _repeats() -> Column:
    return F.col("original.record_id") != F.col("record_id")


def _as_revisit() -> dict[str, Column]:
    """Return the column updates for a revisit. One already referring to the original keeps its id."""
    original = F.col("original")
    existing_id = F.when(
        F.col("refers_to_id") == original.record_id, F.col("record_id")
    )
    return {
        "record_type": F.lit(REVISIT),
        "record_id": F.coalesce(
            existing_id, _record_id("record_id", original.record_id)
        ),
        "refers_to_id": original.record_id,
        "refers_to_url": original.url,
        "refers_to_date": original.captured_at,
        "payload": F.lit(None).cast("binary"),
        "payload_bytes": F.lit(None).cast("long"),
    }


def _header() -> Column:
    return F.struct("page_id", "record_id", "url", "captured_at")


def _base32_sha1(payload: Column) -> Column:
    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    return F.translate(
        let(F.sha1(payload), hex_to_base32), _SPARK_DIGITS, _BASE32_DIGITS
    )


def _record_id(*parts: Column | str) -> Column:
    """Build a name-based UUID (version 8), formatted as a URI for a WARC header."""
    hex_digest = F.sha2(F.concat_ws(" ", *parts), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")
