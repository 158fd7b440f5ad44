"""Fixed vocabularies, field specs and scaling bounds of the purchase-funnel model.

Everything here is plain data.  Functions across the package take these as
defaults and accept overrides, so a shop with different traffic can re-fit the
bounds without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# The five raw funnel stages the stage report is filtered to, in report order.
FUNNEL_STAGES = ("ALL_VISITS", "PRODUCT_VIEW", "ADD_TO_CART", "CHECKOUT", "TRANSACTION")

# Canonical stage labels that a '|'-joined sorted stage set keeps unchanged.
KEPT_STAGE_LABELS = (
    "ALL_VISITS",
    "ALL_VISITS|PRODUCT_VIEW",
    "ADD_TO_CART|ALL_VISITS|PRODUCT_VIEW",
    "ADD_TO_CART|ALL_VISITS|CHECKOUT|PRODUCT_VIEW",
    "ALL_VISITS|CHECKOUT|PRODUCT_VIEW",
)

# Slot of each canonical label in the model's stage one-hot input (slots 0..5).
STAGE_INPUT_SLOTS = (
    "ALL_VISITS|PRODUCT_VIEW",
    "ALL_VISITS",
    "ADD_TO_CART|ALL_VISITS|PRODUCT_VIEW",
    "TRANSACTION",
    "ADD_TO_CART|ALL_VISITS|CHECKOUT|PRODUCT_VIEW",
    "ALL_VISITS|CHECKOUT|PRODUCT_VIEW",
)

# The model's six output scores, in output order.
OUTPUT_STAGES = (
    "all_visits",
    "product_view",
    "add_to_cart",
    "checkout_with_add_to_cart",
    "checkout_without_add_to_cart",
    "transaction",
)

# Output stages that the shop targets with the cart campaign.
CART_STAGES = ("add_to_cart", "checkout_with_add_to_cart", "checkout_without_add_to_cart", "transaction")

# Client-id segments that the report extraction fetches.
SEGMENTS = ("GA1", "GA2", "GA3", "GA4", "GA5", "GA6", "GA7", "GA8", "GA9")

# Values of the searchUsed dimension that set the two search flags.
WITH_SEARCH = "Visits With Site Search"
WITHOUT_SEARCH = "Visits Without Site Search"

# Device categories of the three device flags, in the model's effective order.
DEVICE_ORDER = ("mobile", "desktop", "tablet")

# Report-type names of the seven landing reports.
REPORT_TYPES = (
    "users",
    "users_mobile_brand",
    "sessions",
    "sessions_shopping_stages",
    "hits",
    "product_info",
    "session_index",
)
SESSION_REPORTS = ("sessions", "sessions_shopping_stages", "hits", "product_info", "session_index")

# Landing table written by each report type.
LANDING_TABLE = {
    "users": "users",
    "users_mobile_brand": "users_mobile_brand",
    "sessions": "sessions",
    "sessions_shopping_stages": "session_stages",
    "hits": "hits",
    "product_info": "product_info",
    "session_index": "session_index",
}

# Intended primary key of each landing table.  The product key omits the minute.
LANDING_KEYS = {
    "users": ("client_id", "day_of_data_capture"),
    "users_mobile_brand": ("client_id", "day_of_data_capture"),
    "sessions": ("client_id", "day_of_data_capture", "session_id"),
    "session_stages": ("client_id", "day_of_data_capture", "session_id", "shopping_stage"),
    "hits": ("client_id", "day_of_data_capture", "session_id", "date_hour_minute"),
    "product_info": ("client_id", "day_of_data_capture", "session_id", "product_name"),
    "session_index": ("client_id", "day_of_data_capture", "session_id"),
}

# Settings component and parameter names of the run configuration.
CONFIG_COMPONENT = "stage_prediction"
PREDICTION_INTERVAL = "days_prediction_interval"
TRAINING_INTERVAL = "days_training_interval"
MODEL_VERSION = "model_version"
STAGE_THRESHOLD = "stage_threshold"
DEFAULT_INTERVAL_DAYS = 60
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Field:
    """One wanted report field: output column, report name and whether it is numeric."""

    column: str
    report_name: str
    numeric: bool = True


# Wanted fields of each typed table, located in the report by name.
USER_FIELDS = (
    Field("device_category", "ga:deviceCategory", numeric=False),
    Field("browser", "ga:browser", numeric=False),
    Field("revenue_per_user", "ga:revenuePerUser"),
    Field("transactions_per_user", "ga:transactionsPerUser"),
)
SESSION_FIELDS = (
    Field("search_used", "ga:searchUsed", numeric=False),
    Field("days_since_last_session", "ga:daysSinceLastSession"),
    Field("session_duration", "ga:sessionDuration"),
    Field("unique_page_views", "ga:uniquePageviews"),
    Field("transactions", "ga:transactions"),
    Field("transaction_revenue", "ga:transactionRevenue"),
    Field("unique_purchases", "ga:uniquePurchases"),
    Field("search_result_views", "ga:searchResultViews"),
    Field("search_uniques", "ga:searchUniques"),
    Field("search_depth", "ga:searchDepth"),
    Field("search_refinements", "ga:searchRefinements"),
)
HIT_FIELDS = (Field("time_on_page", "ga:timeOnPage"),)
PRODUCT_FIELDS = (
    Field("quantity_added_to_cart", "ga:quantityAddedToCart"),
    Field("product_adds_to_cart", "ga:productAddsToCart"),
    Field("product_checkouts", "ga:productCheckouts"),
    Field("item_quantity", "ga:itemQuantity"),
    Field("item_revenue", "ga:itemRevenue"),
    Field("product_detail_views", "ga:productDetailViews"),
    Field("cart_to_detail_rate", "ga:cartToDetailRate"),
)
PRODUCT_METRICS = tuple(f.column for f in PRODUCT_FIELDS)
SESSION_METRICS = tuple(f.column for f in SESSION_FIELDS if f.numeric)

# Min-max bounds of the eight hit features, in hit-vector order: (feature, min, max).
HIT_BOUNDS = (
    ("time_on_page", 0.0, 1451.0),
    ("product_detail_views", 0.0, 2.0),
    ("cart_to_detail_rate", 0.0, 100.0),
    ("item_quantity", 0.0, 1.0),
    ("item_revenue", 0.0, 482.0),
    ("product_adds_to_cart", 0.0, 1.0),
    ("product_checkouts", 0.0, 1.0),
    ("quantity_added_to_cart", 0.0, 1.0),
)

# Min-max bounds of the ten scaled session features, in session-vector order.
SESSION_BOUNDS = (
    ("session_duration", 8.0, 11196.0),
    ("unique_page_views", 1.0, 115.0),
    ("transactions", 0.0, 1.0),
    ("transaction_revenue", 0.0, 4477.0),
    ("unique_purchases", 0.0, 5.0),
    ("days_since_last_session", 0.0, 149.0),
    ("search_result_views", 0.0, 40.0),
    ("search_uniques", 0.0, 22.0),
    ("search_depth", 0.0, 118.0),
    ("search_refinements", 0.0, 25.0),
)

# Min-max bounds of the five scaled user features, in user-vector order.
USER_BOUNDS = (
    ("session_count", 1.0, 6305.0),
    ("device_transactions_per_user", 0.007, 0.048),
    ("device_revenue_per_transaction", 225.0, 2432.607),
    ("browser_transactions_per_user", 0.015, 0.061),
    ("browser_revenue_per_transaction", 1540.256, 4209.32),
)

HIT_WIDTH = len(HIT_BOUNDS)  # 8
SESSION_WIDTH = len(SESSION_BOUNDS) + 4  # 14
USER_WIDTH = len(USER_BOUNDS) + len(DEVICE_ORDER)  # 8
STAGE_WIDTH = len(STAGE_INPUT_SLOTS)  # 6

# Added to the transaction total when dividing revenue by transactions.
COHORT_EPSILON = 1e-5

# Expected model tensors by load position: (name, shape).  Hidden width 30.
HIDDEN = 30
MODEL_LAYOUT = (
    ("lstm1.weight_ih", (4 * HIDDEN, HIT_WIDTH)),
    ("lstm1.weight_hh", (4 * HIDDEN, HIDDEN)),
    ("lstm1.bias_ih", (4 * HIDDEN,)),
    ("lstm1.bias_hh", (4 * HIDDEN,)),
    ("lstm2.weight_ih", (4 * HIDDEN, STAGE_WIDTH + SESSION_WIDTH + HIDDEN)),
    ("lstm2.weight_hh", (4 * HIDDEN, HIDDEN)),
    ("lstm2.bias_ih", (4 * HIDDEN,)),
    ("lstm2.bias_hh", (4 * HIDDEN,)),
    ("fc1.weight", (HIDDEN, USER_WIDTH + HIDDEN)),
    ("fc1.bias", (HIDDEN,)),
    ("fc2.weight", (len(OUTPUT_STAGES), HIDDEN)),
    ("fc2.bias", (len(OUTPUT_STAGES),)),
)

# Response messages of the prediction lookup.
INVALID_ID_MESSAGE = "Invalid client id."
NO_PREDICTION_MESSAGE = "No associated predictions found for that ID."

# Pattern of a client id the lookup accepts; a single trailing newline is tolerated.
VALID_CLIENT_ID_PATTERN = r"^[a-zA-Z0-9.]+\n?\z"

# A decimal number as the decoder accepts it; 'NaN' counts as a number.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^NaN\z"
