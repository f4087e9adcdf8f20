"""Column expressions: view test, event time, window ends, visitor offsets, salts."""

from clicklens.functions.columns import (
    CART,
    DAY_SECONDS,
    FAVOURITE,
    HOUR_SECONDS,
    OFFSET_BITS,
    OFFSET_SEED,
    PAGE_VIEW,
    PURCHASE,
    SLIDING_SIZE_SECONDS,
    SLIDING_SLIDE_SECONDS,
    day_of,
    event_time,
    hour_end_ms,
    is_view,
    pane_index,
    panes_per_window,
    salt,
    sliding_ends_from_pane,
    tumbling_end_ms,
    utc_text_ms,
    visitor_offset,
)

__all__ = [
    "CART",
    "DAY_SECONDS",
    "FAVOURITE",
    "HOUR_SECONDS",
    "OFFSET_BITS",
    "OFFSET_SEED",
    "PAGE_VIEW",
    "PURCHASE",
    "SLIDING_SIZE_SECONDS",
    "SLIDING_SLIDE_SECONDS",
    "day_of",
    "event_time",
    "hour_end_ms",
    "is_view",
    "pane_index",
    "panes_per_window",
    "salt",
    "sliding_ends_from_pane",
    "tumbling_end_ms",
    "utc_text_ms",
    "visitor_offset",
]
