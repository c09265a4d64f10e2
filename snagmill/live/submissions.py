"""Validation, redaction and triage of form posts, shared by the batch jobs and the intake stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snagmill.domain import CATEGORIES, DEFAULT_OCCUPANCY, UNSPECIFIED
from snagmill.functions import privacy
from snagmill.functions.expressions import clamp, first_match, sql_list
from snagmill.functions.json_values import json_number, json_string, parse_object
from snagmill.functions.text import trim_whitespace, utf16_length
from snagmill.functions.times import truncate_to_minute
from snagmill.operators.joins import top_n_per_key, join_dimension

ACCEPTED = "accepted"
RATE_LIMIT_KEY = ("client_hash", "window_start")
IMAGE_DATA_URL_PATTERN = r"\Adata:image/(?:webp|jpeg|png);base64,[A-Za-z0-9+/=]++\z"

REDACTED_COLUMNS = ("title", "complaint_text", "reporter_alias_hash", "image_sha256")
TRIAGE_COLUMNS = (
    "category",
    "zone",
    "facility",
    "floor_name",
    "room_name",
    "location_label",
    "impact_rating",
    "duplicate_count",
    "predicted_risk",
    "resolution_hours",
)

# Variant fields preserve their JSON type; string fields accept any value as its JSON text.
_BODY_SCHEMA = """
    title variant, text variant, facility variant, category variant, rating variant, image variant,
    anonymous variant, reporterName variant, duplicateCount variant, occupancy variant,
    zone string, floor string, room string, location string"""

RISK_RULES = {
    "CRITICAL": "duplicate_count >= 4 OR impact_rating = 1",
    "HIGH": "duplicate_count >= 2 OR impact_rating = 2",
    "MEDIUM": "impact_rating = 3",
}


@dataclass(frozen=True)
class IntakePolicy:
    """Site configuration: the allowed origin, the secret hashing pepper, and rate, size and retention limits."""

    origin: str
    pepper: str
    requests_per_minute: int = 10
    max_image_bytes: int = 5_000_000
    retention_days: int = 365


def add_rate_limit_key(requests: DataFrame, pepper: str) -> DataFrame:
    """Add each request's hashed client IP and the start of its one-minute window."""
    forwarded_ip = trim_whitespace("substring_index(forwarded_for, ',', 1)")
    client_ip = F.coalesce(
        F.nullif(forwarded_ip, F.lit("")), F.expr("nullif(real_ip, '')"), F.lit("local")
    )
    return requests.withColumns(
        {
            "client_hash": privacy.private_hash(client_ip, pepper),
            "window_start": truncate_to_minute("received_at"),
        }
    )


def parse_posts(requests: DataFrame) -> DataFrame:
    """Parse the body into ``post`` (null unless it is a JSON object) and extract the fields used in validation."""
    parsed_df = requests.withColumn("post", parse_object("body", _BODY_SCHEMA)).drop(
        "body"
    )
    typed_df = parsed_df.withColumns(
        {
            **{
                name: trim_whitespace(f"coalesce({json_string(f'post.{name}')}, '')")
                for name in ("title", "text", "facility")
            },
            "category": F.expr(json_string("post.category")),
            "rating": F.expr(f"double({json_number('post.rating')})"),
            "image_url": F.expr(json_string("post.image")),
        }
    )
    image_bytes = F.expr("try_to_binary(substring_index(image_url, ',', -1), 'base64')")
    return typed_df.withColumn(
        "image", F.when(F.col("image_url").rlike(IMAGE_DATA_URL_PATTERN), image_bytes)
    )


def _header_rejection_reason(policy: IntakePolicy) -> Column:
    return first_match(
        {
            "content_type": "NOT (substring_index(content_type, ';', 1) <=> 'application/json')",
            "origin": f"origin NOT IN {sql_list(['', policy.origin])}",
        }
    )


def _field_rejection_reason(policy: IntakePolicy) -> Column:
    return first_match(
        {
            "body": "post IS NULL",
            "title": f"{utf16_length('title')} NOT BETWEEN 4 AND 100",
            "text": f"{utf16_length('text')} NOT BETWEEN 12 AND 1200",
            "facility": "facility = ''",
            "category": f"category IS NULL OR category NOT IN {sql_list(CATEGORIES)}",
            "rating": "rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5)",
            "image": f"image_url IS NOT NULL AND (image IS NULL OR length(image) > {policy.max_image_bytes})",
        }
    )


def validate_requests(
    requests: DataFrame, policy: IntakePolicy, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Return one parsed row per request with its ``verdict``: 'accepted' or the first rule it fails.

    ``prior_counts`` holds the ``request_count`` already consumed per client and one-minute window.
    """
    deduped_df = add_rate_limit_key(
        top_n_per_key(requests, ["request_id"], ["received_at"]), policy.pepper
    )
    posts = parse_posts(deduped_df).withColumns(
        {
            "header_flaw": _header_rejection_reason(policy),
            "field_flaw": _field_rejection_reason(policy),
        }
    )
    verdict_sql = f"coalesce(header_flaw, IF(within_limit, NULL, 'rate'), field_flaw, '{ACCEPTED}')"
    joined_df = posts.join(
        _apply_rate_limit(requests, policy, prior_counts), "request_id", "left"
    )
    return joined_df.withColumn("verdict", F.expr(verdict_sql))


def _apply_rate_limit(
    requests: DataFrame, policy: IntakePolicy, prior_counts: DataFrame | None
) -> DataFrame:
    """Return the ids of requests within each client's per-minute limit. Bursts are pruned before the shuffle."""
    limit = policy.requests_per_minute
    eligible_df = add_rate_limit_key(
        requests.filter(_header_rejection_reason(policy).isNull()), policy.pepper
    )
    deduped_df = eligible_df.select("request_id", *RATE_LIMIT_KEY).distinct()
    allowed_df = top_n_per_key(
        deduped_df, RATE_LIMIT_KEY, ["request_id"], limit, "turn"
    )
    if prior_counts is not None:
        allowed_df = join_dimension(allowed_df, prior_counts, RATE_LIMIT_KEY).filter(
            f"turn + coalesce(request_count, 0) <= {limit}"
        )
    return allowed_df.selectExpr("request_id", "true AS within_limit")


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(f"verdict = '{ACCEPTED}'")


def redact(posts: DataFrame, pepper: str) -> DataFrame:
    """Populate `REDACTED_COLUMNS` by masking contact details in the text and hashing the reporter name and image."""
    reporter_name = F.lower(trim_whitespace(json_string("post.reporterName")))
    is_named = F.expr("to_json(post.anonymous) = 'false'") & (reporter_name != "")
    hashed_df = posts.withColumns(
        {
            "complaint_text": F.expr("text"),
            "reporter_alias_hash": F.when(
                is_named, privacy.private_hash(reporter_name, pepper)
            ),
            "image_sha256": F.sha2("image", 256),
        }
    )
    return privacy.redact(
        privacy.redact(hashed_df, "title", privacy.ANY_FIELD),
        "complaint_text",
        privacy.DESCRIPTION,
    )


def count_redactions(posts: DataFrame, pepper: str) -> DataFrame:
    """Count redacted posts and replacements per field and marker, excluding markers already in the input."""
    markers = sql_list(dict.fromkeys(rule.marker for rule in privacy.DESCRIPTION))

    def marker_count_sql(text: str) -> str:
        return f"(length({text}) - length(replace({text}, marker))) div length(marker)"

    redacted_df = redact(posts.withColumn("sent_title", F.expr("title")), pepper)
    return (
        redacted_df.selectExpr(
            "stack(2, 'title', sent_title, title, 'text', text, complaint_text) AS (field, sent, kept)"
        )
        .selectExpr("*", f"explode(array{markers}) AS marker")
        .selectExpr(
            "field",
            "marker",
            f"{marker_count_sql('kept')} - {marker_count_sql('sent')} AS added",
        )
        .groupBy("field", "marker")
        .agg(
            F.expr("count_if(added > 0) AS posts"),
            F.expr("sum(added) AS replacements"),
            F.expr("avg(int(added > 0)) AS post_share"),
        )
    )


def triage(posts: DataFrame) -> DataFrame:
    """Populate `TRIAGE_COLUMNS` by filling location defaults, assigning a risk level and estimating repair time."""
    raw_duplicate_count = F.expr(
        f"coalesce(double({json_number('post.duplicateCount')}), 0)"
    )
    filled_df = posts.withColumns(
        {
            "zone": F.expr(f"coalesce(post.zone, '{UNSPECIFIED}')"),
            "floor_name": F.expr(f"coalesce(post.floor, '{UNSPECIFIED}')"),
            "room_name": F.expr(f"coalesce(post.room, '{UNSPECIFIED}')"),
            "location_label": F.expr("coalesce(post.location, facility)"),
            "impact_rating": F.expr("try_cast(rating AS int)"),
            "duplicate_count": clamp(raw_duplicate_count, 0, 99).cast("int"),
            "occupancy": F.expr(
                f"coalesce({json_number('post.occupancy')}, '{DEFAULT_OCCUPANCY}')"
            ),
        }
    )
    return filled_df.withColumns(
        {
            "predicted_risk": first_match(RISK_RULES, "LOW"),
            "resolution_hours": _estimate_repair_hours(),
        }
    )


def _estimate_repair_hours() -> Column:
    """Estimate repair hours with decimals so ties round correctly, falling back to doubles if occupancy overflows."""

    def build_estimate_sql(occupancy: str) -> str:
        hours = f"1 + 0.72 * (6L - impact_rating) + 0.35 * least(duplicate_count, 5) + 0.018 * {occupancy}"
        return f"double(round(greatest(0.4, {hours}), 1))"

    decimal_occupancy = "try_cast(occupancy AS decimal(30, 12))"
    return F.expr(
        f"IF({decimal_occupancy} IS NULL, {build_estimate_sql('double(occupancy)')}, {build_estimate_sql(decimal_occupancy)})"
    )
