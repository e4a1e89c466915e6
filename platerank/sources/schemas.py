"""Declared schemas, as ordered ``column -> Spark type`` mappings. Timestamps are naive UTC."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def to_struct_type(schema: Schema) -> str:
    """Format the schema as a ``struct<...>`` type string."""
    return (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in schema.items())
        + ">"
    )


PLACES = {
    "place_id": "string",
    "name": "string",
    "rating": "double",
    "review_count": "bigint",
    "price_level": "string",
    "website": "string",
    "photo_url": "string",
    "address": "string",
    "types": "array<string>",
    "hours": "array<string>",
    "lat": "double",
    "lng": "double",
    "neighborhood": "string",
    "ingested_at": "timestamp_ntz",
}

# The fields tracked by change data capture (CDC).
TRACKED_FIELDS = (
    "name",
    "rating",
    "review_count",
    "price_level",
    "website",
    "address",
    "types",
    "hours",
    "photo_url",
)

# The fields that are JSON strings in snapshots and arrays in the stored tables.
ARRAY_FIELDS = ("types", "hours")

SNAPSHOTS = {"run_ts": "timestamp_ntz", **PLACES, "types": "string", "hours": "string"}

OBSERVATIONS = {"observation_id": "bigint", **SNAPSHOTS}

PHOTOS = {
    "place_id": "string",
    "photo_resource_name": "string",
    "ingested_at": "timestamp_ntz",
}

STATE = {
    "place_id": "string",
    "hash": "string",
    **{field: PLACES[field] for field in TRACKED_FIELDS},
    "last_seen": "timestamp_ntz",
}

EVENTS = {
    "event_id": "string",
    "place_id": "string",
    "change_type": "string",
    "old_value": "string",
    "new_value": "string",
    "detected_at": "timestamp_ntz",
}

# Four values are denormalized from the before/after images, so scoring need not parse the JSON.
CAPTURED_EVENTS = {
    **EVENTS,
    "old_rating": "double",
    "new_rating": "double",
    "old_review_count": "bigint",
    "new_review_count": "bigint",
}

RESPONSES = {
    "response_id": "bigint",
    "run_ts": "timestamp_ntz",
    "request_seq": "bigint",
    "area_id": "bigint",
    "neighborhood": "string",
    "included_type": "string",
    "received_at": "timestamp_ntz",
    "body": "string",
    "error": "string",
}

REJECTS = {**RESPONSES, "reason": "string"}

# One element of the "places" array in a response body.
SEARCH_RESULT = {
    "id": "string",
    "displayName": "struct<text: string>",
    "rating": "double",
    "userRatingCount": "bigint",
    "priceLevel": "string",
    "formattedAddress": "string",
    "types": "array<string>",
    "location": "struct<latitude: double, longitude: double>",
    "regularOpeningHours": "struct<weekdayDescriptions: array<string>>",
    "photos": "array<struct<name: string>>",
    "websiteUri": "string",
}

REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "category": "string",
    "neighborhood": "string",
    "cuisine": "string",
    "price": "string",
    "row_limit": "int",
}

SCORES_AND_FLAGS = {
    "rating_score": "double",
    "popularity_score": "double",
    "velocity_score": "double",
    "hidden_gem_score": "double",
    "newcomer_score": "int",
    "is_best_overall": "boolean",
    "is_hot_right_now": "boolean",
    "is_hidden_gem": "boolean",
    "is_new_spot": "boolean",
}

SCORES = {
    "place_id": "string",
    "name": "string",
    "rating": "double",
    "review_count": "bigint",
    "price_level": "int",
    "neighborhood": "string",
    "website": "string",
    "photo_url": "string",
    "address": "string",
    "all_types": "array<string>",
    "hours": "array<string>",
    "lat": "double",
    "lng": "double",
    "ingested_at": "timestamp_ntz",
    **SCORES_AND_FLAGS,
    "first_seen_at": "timestamp_ntz",
}

QUALITY_REPORT = {
    "model": "string",
    "column_name": "string",
    "check_name": "string",
    "failures": "bigint",
    "passed": "boolean",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "search_areas": {"area_id": "bigint", "neighborhood": "string"},
    "search_types": {"type_id": "bigint", "included_type": "string"},
    "search_responses": RESPONSES,
    "place_snapshots": OBSERVATIONS,
    "raw_restaurants": PLACES,
    "raw_restaurant_photos": PHOTOS,
    "restaurant_hashes": STATE,
    "cdc_events": EVENTS,
    "recommendation_requests": REQUESTS,
    "cuisine_terms": {"term": "string"},
}
