"""Names and defaults shared by every job."""

# The nine event columns in header order; the typed schema binds by position.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Columns parsed as 64-bit integers, and the one parsed as a number.
ID_COLUMNS = ("product_id", "category_id", "user_id")
PRICE_COLUMN = "price"

# The event types the brand report counts, in report order.
REPORT_TYPES = ("view", "cart", "purchase")

# Report metric names, one per report type.
REPORT_METRICS = ("view_count", "cart_count", "purchase_count")

# Column family of the brand report store.
REPORT_FAMILY = "report"

# Column family of the live count history store.
HISTORY_FAMILY = "events"

# Key of the messages on the counts topic.
COUNTS_KEY = "event_type_agg"

# Default topic names of the event and counts streams.
EVENT_TOPIC = "shop-events"
COUNTS_TOPIC = "shop-counts"

# Format of event_time: 'YYYY-MM-DD HH:MM:SS UTC'.
EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC\z"

# Defaults of the live counters and dashboard feeds.
BATCH_SECONDS = 2
SERIES_POINTS = 15
TOP_BRANDS = 20
PREVIEW_ROWS = 10
