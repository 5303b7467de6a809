"""Business rules for cleaning, scoring and alerting."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import Any

from tallyhouse.domain import TRANSACTION_TYPES


@dataclass(frozen=True)
class Rules:
    """Configurable thresholds and settings used by the jobs.

    Attributes:
        allowed_types: transaction types accepted during cleaning.
        month_first: whether ``03/04/2024`` is parsed as 4 March rather than 3 April.
        flag_threshold: minimum absolute amount that must be reported as a large transaction.
        as_of: reference date for computing recency.
        score_bins: quantile bins per metric; 3 gives tertiles.
        high_value_min: minimum total score for HIGH_VALUE.
        new_customer_min: minimum total score for NEW_CUSTOMER, which also requires the highest recency score.
        at_risk_min: minimum total score for AT_RISK; anything lower is DORMANT.
        alert_pct: AT_RISK percentage above which the portfolio alert is raised.
    """

    allowed_types: tuple[str, ...] = TRANSACTION_TYPES
    month_first: bool = False
    flag_threshold: Decimal = Decimal("5000.00")
    as_of: date = date(2024, 6, 30)
    score_bins: int = 3
    high_value_min: int = 8
    new_customer_min: int = 6
    at_risk_min: int = 4
    alert_pct: int = 40

    def __post_init__(self) -> None:
        if self.score_bins < 1:
            raise ValueError(f"score_bins must be at least 1, not {self.score_bins}")

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "Rules":
        """Build rules from a mapping. Omitted settings use their defaults; unknown keys raise an error."""
        converters = {
            "allowed_types": lambda names: tuple(
                name for name in names if name is not None
            ),
            "flag_threshold": lambda value: Decimal(str(value)),
            "as_of": lambda value: date.fromisoformat(str(value)),
        }
        converted = {
            name: convert(settings[name])
            for name, convert in converters.items()
            if name in settings
        }
        return cls(**{**settings, **converted})

    @classmethod
    def from_json(cls, path: str) -> "Rules":
        """Read rules from a local JSON file containing a single object."""
        return cls.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_RULES = Rules()
