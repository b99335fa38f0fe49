"""Input schemas. Raw values are kept as strings so validation can distinguish missing from malformed values."""

from collections.abc import Iterable

INTERACTION_COLUMNS = (
    "user_id",
    "product_id",
    "rating",
    "event_timestamp",
    "purchase_flag",
    "session_id",
)
PRODUCT_COLUMNS = ("product_id", "name", "category", "price", "popularity_score")

# Ingestion metadata (sequence number and arrival time). These columns are not part of the payload.
ARRIVAL_COLUMNS = ("row_seq", "record_seq", "received_at")

# Film genres, in the same order as the flag columns in a film file.
GENRES = (
    "Unknown",
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film_Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci_Fi",
    "Thriller",
    "War",
    "Western",
)
GENRE_COLUMNS = tuple(f"genre_{genre.lower()}" for genre in GENRES)


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares all ``columns`` as strings."""
    return ", ".join(f"{name} string" for name in columns)


INTERACTION_STRING_SCHEMA = build_string_schema(INTERACTION_COLUMNS)
PRODUCT_STRING_SCHEMA = build_string_schema(PRODUCT_COLUMNS)
PRODUCT = "product_id string, name string, category string, price double, popularity_score double"
FILM_RATING_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, epoch_seconds bigint"
)
FILM_SCHEMA = (
    "movie_id bigint, title string, release_date string, video_release_date string, detail_url string, "
    + ", ".join(f"{name} int" for name in GENRE_COLUMNS)
)
RESPONSE_SCHEMA = (
    "url string, polled_at timestamp_ntz, attempt int, http_status int, body string"
)
USER_FACTORS_SCHEMA = "user_id string, factors array<double>"
PRODUCT_FACTORS_SCHEMA = "product_id string, factors array<double>"

TABLE_SCHEMAS = {
    "raw_interactions": f"row_seq bigint, {INTERACTION_STRING_SCHEMA}, received_at timestamp_ntz",
    "raw_products": f"record_seq bigint, {PRODUCT_STRING_SCHEMA}",
    "source_files": "file_path string, dataset string, file_text string",
    "raw_ratings": f"line_seq bigint, {FILM_RATING_SCHEMA}",
    "raw_films": FILM_SCHEMA,
    "api_responses": f"response_id bigint, {RESPONSE_SCHEMA}",
    "feed_snapshots": f"record_seq bigint, file_name string, {PRODUCT}",
    "model_users": USER_FACTORS_SCHEMA,
    "model_products": PRODUCT_FACTORS_SCHEMA,
    "recommend_requests": "request_id bigint, requested_at timestamp_ntz, user_id string, k int",
    "feature_saves": "save_seq bigint, version_label string, saved_at timestamp_ntz",
    "feature_requests": (
        "request_id bigint, requested_at timestamp_ntz, user_id string, product_id string, version_label string"
    ),
}
