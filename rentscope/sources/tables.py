"""Declared schemas of the market tables and a reader that uses them.

Reading with a declared schema skips inference, keeps types stable across
files, and lets Parquet prune every column a query does not name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REVIEW_SCORE_COLUMNS = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
]

# One row per listing per monthly scrape; text fields stay raw text.
LISTING_SNAPSHOTS = _struct(
    ("id", _L), ("scrape_id", _L), ("last_scraped", _S), ("city", _S), ("name", _S),
    ("description", _S), ("host_id", _L), ("host_response_rate", _S),
    ("host_acceptance_rate", _S), ("host_is_superhost", _S), ("host_identity_verified", _S),
    ("neighbourhood_cleansed", _S), ("latitude", _D), ("longitude", _D),
    ("property_type", _S), ("room_type", _S), ("accommodates", _I), ("bathrooms", _D),
    ("bathrooms_text", _S), ("bedrooms", _D), ("beds", _D), ("amenities", _S), ("price", _S),
    ("minimum_nights", _I), ("number_of_reviews_ltm", _I),
    *[(c, _D) for c in REVIEW_SCORE_COLUMNS],
    ("instant_bookable", _S),
)

# One row per guest review.
GUEST_REVIEWS = _struct(
    ("listing_id", _L), ("id", _L), ("date", _S), ("reviewer_id", _L),
    ("reviewer_name", _S), ("comments", _S),
)

# Nightly rates and availability as each scrape published them for the year ahead.
LISTING_CALENDAR = _struct(
    ("listing_id", _L), ("scrape_id", _L), ("date", _S), ("available", _S), ("price", _S),
    ("minimum_nights", _I), ("maximum_nights", _I),
)

# What hosts enter about listings that are not on the market yet.
LISTING_DRAFTS = _struct(
    ("draft_id", _L), ("city", _S), ("month", _I), ("name", _S), ("description", _S),
    ("neighbourhood_cleansed", _S), ("latitude", _D), ("longitude", _D), ("property_type", _S),
    ("room_type", _S), ("accommodates", _I), ("bedrooms", _I), ("beds", _I), ("bathrooms", _D),
    ("amenities", _S), ("review_scores_rating", _D), ("host_is_superhost", _I),
)

AXES = ["location", "size_capacity", "quality", "amenities", "description", "seasonality"]

# Exported scoring table of a trained model: listing x month x model.
LISTING_SCORES = _struct(
    ("listing_id", _L), ("month", _I), ("model_name", _S), ("split", _S), ("name", _S),
    ("neighbourhood_cleansed", _S), ("latitude", _D), ("longitude", _D),
    ("property_type", _S), ("room_type", _S), ("accommodates", _I), ("bedrooms", _I),
    ("beds", _I), ("bathrooms", _D), ("host_is_superhost", _I), ("review_scores_rating", _D),
    ("total_reviews", _I), ("price", _D), ("predicted_price", _D), ("p_base_log", _D),
    *[(f"p_{a}", _D) for a in AXES],
)

_VEC = T.ArrayType(T.FloatType(), True)

# Per-axis hidden vectors of the same model, one row per listing and model.
LISTING_VECTORS = _struct(("listing_id", _L), ("model_name", _S), *[(f"h_{a}", _VEC) for a in AXES])

_AREA_PROPERTIES = _struct(
    ("neighbourhood", _S), ("neighbourhood_group", _S), ("AREA_NAME", _S), ("AREA_ID", _L)
)
_GEOMETRY = _struct(
    ("type", _S), ("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(_D))))
)
AREA_FEATURE = _struct(("type", _S), ("properties", _AREA_PROPERTIES), ("geometry", _GEOMETRY))

# GeoJSON FeatureCollection per city.
NEIGHBOURHOOD_AREAS = _struct(("city", _S), ("type", _S), ("features", T.ArrayType(AREA_FEATURE)))

# Fetched HTML pages of the public data catalogue.
CATALOGUE_PAGES = _struct(("page_id", _L), ("url", _S), ("fetched_at", T.TimestampType()), ("html", _S))

# Per-epoch training history of model runs.
TRAINING_EPOCHS = _struct(
    ("run_id", _L), ("model_name", _S), ("city", _S), ("excluded_axes", T.ArrayType(_S)),
    ("epoch", _I), ("train_rmse", _D), ("train_mape", _D), ("val_rmse", _D), ("val_mape", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "listing_snapshots": LISTING_SNAPSHOTS,
    "guest_reviews": GUEST_REVIEWS,
    "listing_calendar": LISTING_CALENDAR,
    "listing_drafts": LISTING_DRAFTS,
    "listing_scores": LISTING_SCORES,
    "listing_vectors": LISTING_VECTORS,
    "neighbourhood_areas": NEIGHBOURHOOD_AREAS,
    "catalogue_pages": CATALOGUE_PAGES,
    "training_epochs": TRAINING_EPOCHS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
