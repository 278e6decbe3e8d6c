"""Business parameters of the warehouse: years, calendars, rate cards, bands.

Every number the warehouse applies lives here, so a data team can change a
rate card or the projection year without touching the DataFrame code.  The
defaults are the values the original retail warehouse used.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class TierRates:
    """One rate per sales tier (tier 1 holds the highest sales)."""

    tier1: Decimal
    tier2: Decimal
    tier3: Decimal


@dataclass(frozen=True)
class RateCard:
    """A tiered rate for history rows and for projected rows.

    ``projected_months`` lists the calendar months of the projected year that
    receive a row; ``None`` means every month.
    """

    column: str
    history: TierRates
    projected: TierRates
    projected_months: tuple[int, ...] | None = None


def _d(text: str) -> Decimal:
    return Decimal(text)


# Tiered rate cards, tier 1 / tier 2 / tier 3, as fractions of sales.
DISCOUNT_PCT = RateCard(
    "discount_pct",
    TierRates(_d("0.0500"), _d("0.0650"), _d("0.0800")),
    TierRates(_d("0.0600"), _d("0.0750"), _d("0.0900")),
)
POST_DISCOUNT_PCT = RateCard(
    "post_discount_pct",
    TierRates(_d("0.0300"), _d("0.0400"), _d("0.0500")),
    TierRates(_d("0.0350"), _d("0.0450"), _d("0.0550")),
    projected_months=(1, 2, 3),
)
OTHER_DISCOUNT_PCT = RateCard(
    "other_discount_pct",
    TierRates(_d("0.0150"), _d("0.0200"), _d("0.0250")),
    TierRates(_d("0.0200"), _d("0.0250"), _d("0.0300")),
    projected_months=(1, 2, 3),
)
MANUFACTURING_PCT = RateCard(
    "manufacturing_pct",
    TierRates(_d("0.6200"), _d("0.6600"), _d("0.7000")),
    TierRates(_d("0.6400"), _d("0.6800"), _d("0.7200")),
    projected_months=(1, 2, 3),
)
FREIGHT_PCT = RateCard(
    "freight_pct",
    TierRates(_d("0.0400"), _d("0.0500"), _d("0.0700")),
    TierRates(_d("0.0450"), _d("0.0550"), _d("0.0750")),
)
OTHER_PCT = RateCard(
    "other_pct",
    TierRates(_d("0.0200"), _d("0.0300"), _d("0.0500")),
    TierRates(_d("0.0250"), _d("0.0350"), _d("0.0550")),
)

# Operating-expense bands: (lower bound of net sales, inclusive,
# ads_promotions_pct, other_operational_expense_pct), highest band first.
# Net sales below the last bound, or NULL, take EXPENSE_BAND_FLOOR.
EXPENSE_BANDS = (
    (_d("200000"), _d("0.060"), _d("0.075")),
    (_d("100000"), _d("0.055"), _d("0.070")),
    (_d("50000"), _d("0.050"), _d("0.065")),
    (_d("20000"), _d("0.045"), _d("0.060")),
    (_d("10000"), _d("0.040"), _d("0.055")),
)
EXPENSE_BAND_FLOOR = (_d("0.035"), _d("0.050"))

# Forecast trend adjustments (Increasing, Decreasing, Stable) for in-sample
# history rows and for rows projected one year ahead.
HISTORY_ADJUSTMENT = (_d("0.03"), _d("-0.08"), _d("-0.03"))
PROJECTED_ADJUSTMENT = (_d("0.05"), _d("-0.12"), _d("-0.02"))


@dataclass(frozen=True)
class WarehouseConfig:
    """Parameters of one warehouse build.

    ``first_year`` .. ``base_year`` is the calendar history that gets
    forecasts and rates; ``base_year`` is projected one year ahead.
    """

    first_year: int = 2011
    base_year: int = 2014
    # Fiscal years run April to March and are named by their ending year:
    # fiscal year = calendar year of (date + 9 months).
    fiscal_shift_months: int = 9
    # The date dimension uses a September-start calendar (date + 4 months).
    date_dim_shift_months: int = 4
    # Discounts on order lines are percentages (0-100).
    discount_scale: int = 100
    # Projected price = sum of base-year prices * uplift / divisor.
    projection_uplift: Decimal = _d("1.05")
    projection_divisor: int = 12
    # Forecast blend weights for the current quantity and the trailing mean.
    current_weight: Decimal = _d("0.6")
    trailing_weight: Decimal = _d("0.4")
    trailing_rows: int = 3
    last_year_rows: int = 12
    default_growth: Decimal = _d("0.08")
    growth_cap: Decimal = _d("0.25")
    growth_floor: Decimal = _d("-0.15")
    history_adjustment: tuple = HISTORY_ADJUSTMENT
    projected_adjustment: tuple = PROJECTED_ADJUSTMENT
    tiers: int = 3
    rate_cards: tuple = field(
        default=(
            DISCOUNT_PCT,
            POST_DISCOUNT_PCT,
            OTHER_DISCOUNT_PCT,
            MANUFACTURING_PCT,
            FREIGHT_PCT,
            OTHER_PCT,
        )
    )
    expense_bands: tuple = EXPENSE_BANDS
    expense_floor: tuple = EXPENSE_BAND_FLOOR
    badge_threshold: int = 26000
    badge_default_market: str = "India"

    def card(self, column: str) -> RateCard:
        for card in self.rate_cards:
            if card.column == column:
                return card
        raise KeyError(column)


DEFAULT_CONFIG = WarehouseConfig()
