"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nightrate.domain import CATEGORY_FEATURES, NUMERIC_FEATURES

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns of the scraped dump required for cleaning. Host data and free text are never loaded.
DUMP = _schema(
    id=LONG,
    neighbourhood_cleansed=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    room_type=TEXT,
    accommodates=INT,
    bathrooms=TEXT,
    bathrooms_text=TEXT,
    bedrooms=TEXT,
    beds=TEXT,
    amenities=TEXT,
    price=TEXT,
    price_quote_checkin_date=TEXT,
    price_quote_checkout_date=TEXT,
    minimum_nights=INT,
    availability_365=INT,
    number_of_reviews=INT,
    review_scores_rating=TEXT,
    host_is_superhost=TEXT,
)
DATED_DUMP = StructType([*DUMP, StructField("last_scraped", TIMESTAMP)])

NUMBERS = _schema(**dict.fromkeys(NUMERIC_FEATURES, DOUBLE))
SNAPSHOT = _schema(
    listing_id=LONG,
    **dict.fromkeys(NUMERIC_FEATURES, DOUBLE),
    **dict.fromkeys(CATEGORY_FEATURES, TEXT),
    price_eur=DOUBLE,
)

PLACES = _schema(place_id=LONG, name=TEXT, lat=DOUBLE, lon=DOUBLE)

TYPED_REQUESTS = _schema(
    request_id=LONG,
    place=TEXT,
    room_type=TEXT,
    guests=TEXT,
    bedrooms=TEXT,
    beds=TEXT,
    bathrooms=TEXT,
)
REQUESTS = StructType([*TYPED_REQUESTS, StructField("requested_at", TIMESTAMP)])

_TREE_NODE = dict(
    tree_no=INT,
    node_no=INT,
    cut_column=TEXT,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
)

SAVED_MODELS = _schema(
    model_name=TEXT,
    recipe=TEXT,
    slicing=INT,
    slice_no=INT,
    n_train=LONG,
    base_price=DOUBLE,
    medians=NUMBERS,
)
SAVED_NODES = _schema(model_name=TEXT, **_TREE_NODE, leaf_value=DOUBLE)

STUDY_RUNS = _schema(
    run_id=LONG, snapshot_sha256=TEXT, random_state=LONG, test_size=DOUBLE
)
STUDY_FILES = _schema(run_id=LONG, file_name=TEXT, content=TEXT)
STUDY_NODES = _schema(
    run_id=LONG,
    recipe=TEXT,
    **_TREE_NODE,
    n_rows=LONG,
    mean_price=DOUBLE,
    impurity=DOUBLE,
)

BY_TABLE = {
    "raw_listings": DATED_DUMP,
    "listings": SNAPSHOT,
    "places": PLACES,
    "price_requests": REQUESTS,
    "saved_models": SAVED_MODELS,
    "saved_nodes": SAVED_NODES,
    "study_runs": STUDY_RUNS,
    "study_files": STUDY_FILES,
    "study_nodes": STUDY_NODES,
}
