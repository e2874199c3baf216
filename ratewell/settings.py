"""Defaults and constants for the rate collection service."""

from datetime import timedelta

BASE_CURRENCY = "USD"
# Currencies extracted from each payload, in storage order.
TARGET_CURRENCIES = ("EUR", "GBP", "JPY", "RUB", "CAD", "AUD")
POLL_INTERVAL = timedelta(minutes=5)
# Number of most recent audit rows included in the service statistics.
HISTORY_LENGTH = 100

# Request type and status values that a collection cycle writes to the audit log.
REQUEST_TYPE = "currency_rates"
PENDING = "pending"
SUCCESS = "success"
ERROR = "error"

# Maximum lengths of the store's string columns, in characters.
MAX_REQUEST_TYPE_LENGTH = 50
MAX_STATUS_LENGTH = 20
MAX_CODE_LENGTH = 3
