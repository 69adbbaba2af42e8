"""Business constants shared by every pipeline.

Operators never read the clock or hard-code a rule value: they take a
``Settings`` instance, whose defaults are the publisher's current rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    # Report date. "Yesterday" is the day before; the bundled sample data ends on
    # 2024-12-31, so its natural report date is 2025-01-01.
    as_of: dt.date = dt.date(2025, 1, 1)
    # First day of the daily royalty feeds.
    feeds_since: dt.date = dt.date(2022, 1, 1)
    # Share of royalty revenue kept by the publisher when computing profit.
    publisher_share: Decimal = Decimal("0.5")
    # The one marketplace mapped to the GB territory; every other value is US.
    gb_marketplace: str = "Amazon.co.uk"
    # Ad territories that mix markets and cannot be attributed.
    excluded_territories: tuple[str, ...] = ("USGB", "GBUS")
    # Launch milestones: name and age in days.
    milestones: tuple[tuple[str, int], ...] = (("30d", 30), ("90d", 90), ("12m", 365))
    # Milestones measured from the daily feeds, and the one from the monthly report.
    daily_milestones: tuple[str, ...] = ("30d", "90d")
    yearly_milestone: str = "12m"
    # Monthly payout plans that count as unit sales, and the page-read plan.
    unit_plans: tuple[str, ...] = ("Standard", "Pre Order")
    kenp_plan: str = "Kindle Edition Normalized Pages (KENP)"
    # Benchmark signal: percentage difference that marks better or worse.
    signal_threshold: float = 15.0
    # Metrics where a lower value is better; the benchmark difference is negated.
    lower_is_better: tuple[str, ...] = ("cpc", "spend", "roi")
    # A day CPC above this multiple of the benchmark CPC raises an alert.
    cpc_alert_factor: float = 1.3
    # Recommendation text: at most this many items, cut to this many characters.
    max_recommendations: int = 2
    max_recommendation_chars: int = 200
    # Series read-through: sales channels, in the order used to pick metadata.
    series_channels: tuple[str, ...] = ("alc_ebook", "pod", "kenp")
    scopes: tuple[str, ...] = ("Total", "GB", "US")
    # Number of value buckets used by distributed rank computations.
    rank_buckets: int = 64
    extra: dict = field(default_factory=dict)

    @property
    def yesterday(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)


DEFAULT = Settings()

# Channel names of the three daily royalty feeds.
EBOOK, KENP, PAPERBACK = "ebook", "kenp", "paperback"
