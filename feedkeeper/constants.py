"""Names, rule order and defaults shared by every job of the order feed."""

from __future__ import annotations

from datetime import datetime, timezone

# The clock the feed's reports are judged against unless a caller passes another.
DEFAULT_AS_OF = datetime(2026, 4, 1, 0, 0, 0, tzinfo=timezone.utc)

# The seven fields of an order submission, in document order.
ORDER_FIELDS = [
    "order_id",
    "customer_id",
    "item_name",
    "quantity",
    "unit_price",
    "order_date",
    "created_time",
]

# Fields that must be present, non-null and not exactly "" for a submission to be usable.
REQUIRED_FIELDS = ["order_id", "customer_id", "item_name", "quantity", "unit_price", "order_date"]

# Columns whose change opens a new version event; created_time only orders versions.
TRACKED_COLUMNS = ["customer_id", "item_name", "quantity", "unit_price", "order_date"]

# Rejection reasons in the order they are tested; the first failing one is reported.
REASON_MISSING = "missing_required_field"
REASON_QUANTITY = "invalid_quantity"
REASON_AMOUNT = "invalid_amount"
REASON_FUTURE = "future_order_date"
REASON_BAD_DATE = "invalid_order_date"
REASON_SEQUENCE = "invalid_sequence"
REASONS = [
    REASON_MISSING,
    REASON_QUANTITY,
    REASON_AMOUNT,
    REASON_FUTURE,
    REASON_BAD_DATE,
    REASON_SEQUENCE,
]

# Named data-quality expectations counted over raw submissions (never used for routing).
EXPECTATIONS = ["valid_required_fields", "valid_quantity", "valid_amount", "valid_order_date"]

# ISO-8601 instant accepted for order_date and created_time: seconds, optional fraction, Z or offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# Format of the clock when the future-date rule compares it with the raw order_date text.
AS_OF_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Event-time watermark delay of the streaming trends, in seconds (2 hours).
WATERMARK_SECONDS = 2 * 3600

# Dashboard freshness thresholds in minutes: below the first is Live, below the second Stale.
FRESH_LIVE_MINUTES = 15
FRESH_STALE_MINUTES = 120

# Leaderboard sizes.
TOP_ITEMS = 5
TOP_CUSTOMERS = 10
TOP_ITEMS_PER_DAY = 3
RECOMMENDED_ITEMS = 5
