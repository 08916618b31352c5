"""Business constants and the feature list shared by training and serving."""

SEED = 20260907
TEST_SIZE = 0.2

# City centre coordinates in degrees, and the mean radius of the Earth.
CENTRE_LAT = 41.8962
CENTRE_LON = 12.4823
EARTH_RADIUS_KM = 6371.0088

# Bounds for a valid nightly price: lower prices are placeholders, higher ones are event venues,
# and quotes for longer stays include a discount.
MIN_PRICE_EUR = 20.0
MAX_PRICE_EUR = 1000.0
MAX_QUOTE_NIGHTS = 7

# Room types in menu order, and the maximum listing size a host can enter.
ROOM_TYPES = ("Entire home/apt", "Private room", "Hotel room", "Shared room")
MAX_SIZE = 16

# Price band quantiles and the number of comparable listings returned with each quote.
LOW_QUANTILE = 0.1
HIGH_QUANTILE = 0.9
N_COMPARABLES = 5

# Number of listings in the k-nearest-neighbours vote that assigns a location to an area.
N_NEIGHBOURS = 25

# Tolerance in euros when checking whether a price falls within a band.
BAND_TOLERANCE_EUR = 1e-6

# Model features, in snapshot column order.
NUMERIC_FEATURES = (
    "accommodates",
    "bedrooms",
    "beds",
    "bathrooms",
    "bathroom_shared",
    "amenities_count",
    "minimum_nights",
    "availability_365",
    "number_of_reviews",
    "review_scores_rating",
    "host_is_superhost",
    "latitude",
    "longitude",
    "km_to_center",
)
CATEGORY_FEATURES = ("room_type", "neighbourhood")
FEATURES = NUMERIC_FEATURES + CATEGORY_FEATURES

# Attributes displayed with a listing.
LISTING_ATTRIBUTES = (
    "room_type",
    "neighbourhood",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "km_to_center",
)

# Hyperparameters for the model study.
SHALLOW_DEPTH = 3
CV_FOLDS = 5
PRUNING_STEPS = 20
BAGGED_TREES = 200
FOREST_TREES = 300
SWEEP_TREES = 100
SLICINGS = 4
SLICES = 5
SLICE_TREES = 25
MAX_BOOSTING_ROUNDS = 3000

# Evaluation points for the reported curves, and the number of trees displayed individually.
ENSEMBLE_SIZES = (1, 2, 3, 5, 10, 25, 50, 100, 200)
TRACE_ROUNDS = (1, 2, 3, 5, 10, 25, 50, 100)
TRACE_PERCENTS = (10, 30, 50, 70, 90)
N_DISPLAYED_TREES = 50
