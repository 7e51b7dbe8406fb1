"""Column functions shared by batch and streaming plans."""

from weatherlens.functions.timecols import period_seconds, utc_date, utc_hour, window_start
from weatherlens.functions.tokens import (
    FUNCTION_NAME,
    MOST_FREQUENT_TOKEN_SQL,
    call_most_frequent_token,
    most_frequent_token,
    register_functions,
    tokens,
)

__all__ = [
    "FUNCTION_NAME",
    "MOST_FREQUENT_TOKEN_SQL",
    "call_most_frequent_token",
    "most_frequent_token",
    "period_seconds",
    "register_functions",
    "tokens",
    "utc_date",
    "utc_hour",
    "window_start",
]
