"""Resolve WARC revisit records to restore pages the crawler did not store again after a "304 Not Modified"."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import let
from tillroll.llm.running import aggregate_preceding_rows
from tillroll.llm.urls import canonicalise_url
from tillroll.llm.warc import get_header
from tillroll.workspace import stage

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update (RFC 9111, section 3.2): those describing the stored payload, followed by
# hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "content-digest",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per revisit in the output of ``warc.parse_records``, joined to its original response.

    Each revisit is joined by canonical URL to the latest complete 200 response fetched strictly before it. Timestamp
    ties are broken by the highest record ID. The result has ``record_id``, ``url``, ``canonical_url``,
    ``fetched_at``, ``original_id``, ``original_fetched_at``, ``headers``, ``payload`` and one of the following
    ``outcome`` values:

    - 'resolved': the first validator present in both records matches: ETag (weak or strong), then Last-Modified.
    - 'unverified': the records have no validator in common, so the server's 304 is trusted.
    - 'validator_mismatch': the validator differs or the revisit refers to another record. A change was not captured.
    - 'no_earlier_response': no earlier response exists, or the revisit has no valid URL or timestamp.
    - 'other_profile': the record is not a not-modified revisit.

    Only the first two outcomes have a payload and headers. The original headers are updated with the revisit's,
    except for ``PROTECTED_HEADERS``. Duplicate revisits produce duplicate rows; duplicate responses do not. Other
    records and columns are ignored, and the result is empty if there are no revisits.

    The as-of join uses only timestamps and validators, and range-partitions by time to handle skewed URLs.
    Payloads are shuffled only once, in the final join.
    """
    captures_df = stage(_select_captures(records_df))
    is_revisit = F.col("record_type") == "revisit"
    original = F.col("original")
    version = F.struct("fetched_at", "record_id", "etag", "modified", "checksum", "row")
    events_df = captures_df.drop("payload").withColumns(
        {
            "is_response": ~is_revisit,
            **{name: F.when(is_revisit, F.col(name)) for name in ("url", "headers")},
        }
    )
    order_cols = ["fetched_at", "is_response", "row"]
    matched_df = aggregate_preceding_rows(
        events_df,
        "canonical_url",
        order_cols,
        F.max,
        original=F.when(~is_revisit, version),
    )

    outcome = _classify_revisit_outcome(original)
    revisits_df = matched_df.filter(is_revisit).select(
        "record_id",
        "url",
        "canonical_url",
        "fetched_at",
        outcome.alias("outcome"),
        F.when(F.col("not_modified"), original["record_id"]).alias("original_id"),
        F.when(F.col("not_modified"), original["fetched_at"]).alias(
            "original_fetched_at"
        ),
        "headers",
        # Unresolved revisits use their own row ID as the join key, which matches nothing and avoids skew.
        F.when(outcome.isin("resolved", "unverified"), original["row"])
        .otherwise(F.col("row"))
        .alias("row"),
    )
    responses_df = captures_df.filter(~is_revisit).select(
        "row", F.col("headers").alias("stored_headers"), "payload"
    )
    restored_df = revisits_df.join(responses_df, "row", "left")
    merged_headers = merge_headers(F.col("stored_headers"), F.col("headers"))
    return restored_df.withColumn("headers", merged_headers).drop(
        "row", "stored_headers"
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Merge the permitted headers of a 304 into the stored headers, replacing all lines with the same name."""

    def get_header_name(line: Column) -> Column:
        return F.lower(F.trim(F.substring_index(line, ":", 1)))

    def drop_headers(headers: Column, names: Column) -> Column:
        lines = F.filter(F.split(headers, "\r\n"), lambda line: line.contains(":"))
        return let(
            names,
            lambda excluded: F.filter(
                lines, lambda line: ~F.array_contains(excluded, get_header_name(line))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return F.array_join(
            F.concat(
                drop_headers(stored_headers, F.transform(updates, get_header_name)),
                updates,
            ),
            "\r\n",
        )

    connection_options = F.split(
        F.lower(F.coalesce(get_header(revisit_headers, "Connection"), F.lit(""))),
        r"\s*,\s*",
    )
    return let(
        drop_headers(
            revisit_headers,
            F.concat(F.lit(list(PROTECTED_HEADERS)), connection_options),
        ),
        apply_updates,
    )


def _select_captures(records_df: DataFrame) -> DataFrame:
    """Select revisits and complete responses, with validators and a unique ``row`` ID (stable once materialised)."""
    record_type = F.col("record_type")
    headers = F.coalesce("headers", F.lit(""))
    is_complete = (
        (F.col("status") == 200)
        & ~F.col("truncated").eqNullSafe(True)
        & F.col("payload").isNotNull()
    )
    has_join_keys = F.col("canonical_url").isNotNull() & F.col("fetched_at").isNotNull()
    is_not_modified = F.coalesce(
        F.col("profile").contains(NOT_MODIFIED_PROFILE),
        F.col("status") == 304,
        F.lit(False),
    )
    enriched_df = records_df.select(
        F.monotonically_increasing_id().alias("row"),
        "record_type",
        "record_id",
        "url",
        canonicalise_url(
            F.coalesce(F.when(record_type == "revisit", F.col("refers_to_url")), "url")
        ).alias("canonical_url"),
        "fetched_at",
        "refers_to",
        is_complete.alias("complete"),
        is_not_modified.alias("not_modified"),
        F.regexp_replace(get_header(headers, "ETag"), "^W/", "").alias("etag"),
        get_header(headers, "Last-Modified").alias("modified"),
        F.xxhash64(headers, "payload").alias("checksum"),
        headers.alias("headers"),
        "payload",
    )
    return enriched_df.filter(
        (record_type == "revisit")
        | ((record_type == "response") & F.col("complete") & has_join_keys)
    ).drop("complete")


def _classify_revisit_outcome(original: Column) -> Column:
    validator_matches = F.coalesce(
        F.col("etag") == original["etag"], F.col("modified") == original["modified"]
    )
    return (
        F.when(~F.col("not_modified"), "other_profile")
        .when(original.isNull(), "no_earlier_response")
        .when(
            ~validator_matches | (F.col("refers_to") != original["record_id"]),
            "validator_mismatch",
        )
        .when(validator_matches, "resolved")
        .otherwise("unverified")
    )
