"""Lookup of named parameters in an event's key/value bag.

`event_params` is an array of (key, value) entries where at most one typed slot
of the value is set. A key may repeat within one event; the first entry wins.
The lookup stays inside the row (no explode and regroup, so no shuffle) and
uses only code-generated expressions: `array_position` over the bag's key
array finds the first entry with the key, and `get` reads it. A lambda
`filter` would be interpreted per element, once per parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_SLOT = "string_value"
INT_SLOT = "int_value"
DOUBLE_SLOT = "double_value"

# Parameters the session jobs read, with the slot each is read from.
SESSION_PARAM_SLOTS = {
    "ga_session_id": INT_SLOT,
    "engagement_time_msec": INT_SLOT,
    "entrances": INT_SLOT,
    "ignore_referrer": INT_SLOT,
    "gclid": STRING_SLOT,
    "session_engaged": STRING_SLOT,
    "source": STRING_SLOT,
    "medium": STRING_SLOT,
    "campaign": STRING_SLOT,
}


def param(key: str, slot: str = STRING_SLOT, params: str | Column = "event_params") -> Column:
    """The given slot of the first entry whose key equals `key` exactly; NULL if absent."""
    bag = F.col(params) if isinstance(params, str) else params
    position = F.array_position(bag["key"], F.lit(key))  # 1-based; 0 when absent
    return F.get(bag, position - 1)["value"][slot]


def extract_event_params(
    events: DataFrame,
    slots: dict[str, str] | None = None,
    params: str = "event_params",
) -> DataFrame:
    """Add one column per parameter key, read from its declared slot."""
    slots = SESSION_PARAM_SLOTS if slots is None else slots
    return events.withColumns({key: param(key, slot, params) for key, slot in slots.items()})
