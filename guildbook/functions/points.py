"""Exact arithmetic on points. Amounts are never converted to a floating-point type."""

from guildbook.catalog import GIFT_PRICES
from guildbook.functions.expressions import map_lookup


def to_storable_amount(amount: str) -> str:
    """Round an amount to cents, half away from zero; null if it overflows the balance type."""
    return f"try_cast({amount} AS decimal(8,2))"


def to_cents(points: str) -> str:
    """Convert an amount with two decimal places to integer cents."""
    return f"bigint({points} * 100)"


def from_cents(cents: str) -> str:
    """Convert cents to the decimal type used for stored amounts."""
    return f"CAST(({cents}) * 0.01 AS decimal(8,2))"


def to_total_type(points: str) -> str:
    """Cast an amount to the decimal type used for report totals."""
    return f"CAST({points} AS decimal(18,2))"


def total(points: str) -> str:
    """Sum an amount, defaulting to zero if there are no non-null values."""
    return to_total_type(f"coalesce(sum({points}), 0)")


def gift_price(gift_type: str = "gift_type") -> str:
    """Look up the current price of a gift; null for a null or unknown gift type."""
    return f"CAST({map_lookup(gift_type, GIFT_PRICES)} AS decimal(7,2))"
