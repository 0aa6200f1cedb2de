"""Business rules shared by all jobs."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError


@dataclass(frozen=True)
class Rules:
    """Configuration for order filtering, the delay threshold and the reporting time zone.

    Attributes:
        status: The order status to include in reports; 4 means closed.
        threshold_minutes: An order is delayed if it takes strictly longer than this.
        zone: IANA name of the local time zone.
        vendor_key: Key of the object under a JSON order's ``meta`` that holds the kitchen timestamps.
    """

    status: int = 4
    threshold_minutes: float = 15
    zone: str = "Asia/Riyadh"
    vendor_key: str = "pos"

    def __post_init__(self) -> None:
        if not math.isfinite(self.threshold_minutes) or self.threshold_minutes < 0:
            raise ValueError(
                f"threshold_minutes must be zero or more, got {self.threshold_minutes}"
            )
        if not re.fullmatch(r"\w+", self.vendor_key):
            raise ValueError(
                f"vendor_key must be a plain word, got {self.vendor_key!r}"
            )
        try:
            ZoneInfo(self.zone)
        except (ZoneInfoNotFoundError, ValueError, OSError) as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error

    @property
    def threshold_seconds(self) -> int:
        """The delay threshold, rounded to the nearest second."""
        return round(self.threshold_minutes * 60)


DEFAULT_RULES = Rules()
