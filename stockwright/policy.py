"""Business settings used by the stock reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The wholesaler's data starts on FIRST_DAY and was exported on TODAY.
FIRST_DAY = date(2015, 1, 1)
TODAY = date(2016, 5, 31)


@dataclass(frozen=True)
class Policy:
    """Business rules for building the stock ledger.

    Attributes:
        today: As-of date of the stock on hand. Only sales due after this date are included.
        low_stock: Items without open orders are included only if their stock is below this level.
        excluded_orders: IDs of known erroneous purchase orders, which will never be delivered.
        in_units: Whether to count purchases in units, like stock and sales, instead of outer packs
            as ordered. Counting in packs can show a false shortage when enough stock is on order.
    """

    today: date = TODAY
    low_stock: int = 1000
    excluded_orders: tuple[int, ...] = (2074,)
    in_units: bool = False


DEFAULT_POLICY = Policy()
