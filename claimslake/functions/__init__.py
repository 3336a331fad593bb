"""Column expressions used by the feed plans and gold views."""

from claimslake.functions.parsing import (
    parse_amount,
    parse_iso_date,
    parse_utc_timestamp,
    split_codes,
    utc_midnight,
    month_start,
)

__all__ = [
    "parse_amount", "parse_iso_date", "parse_utc_timestamp", "split_codes",
    "utc_midnight", "month_start",
    
]
