"""Run configuration. Options are validated on construction."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

_DATE_BOUND_PATTERN = re.compile(
    r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):\d{2}(:\d{2})?)?", re.ASCII
)
_TIME_RANGE_PATTERN = re.compile(r"(\d{1,2}):([0-5]?\d)-(\d{1,2}):([0-5]?\d)", re.ASCII)
_MINUTES_PER_DAY = 24 * 60


class OptionError(ValueError):
    """Raised for an invalid option. The message names the option and states what is expected."""


@dataclass(frozen=True)
class Thresholds:
    """Configurable thresholds for the anomaly rules.

    Attributes:
        money_places: decimal places to which an order amount and its payments must match.
        refund_days: maximum number of whole days allowed between an order and its first refund.
        fence_width: IQR multiplier that sets how far the outlier fences lie beyond the quartiles.
        weekend_days: days of the week that count as the weekend (Monday = 0).
    """

    money_places: int = 2
    refund_days: int = 7
    fence_width: Decimal = Decimal("1.5")
    weekend_days: tuple[int, ...] = (5, 6)


@dataclass(frozen=True)
class RunOptions:
    """The date range of a run and its two optional rules. ``None`` and ``""`` mean unset.

    Attributes:
        date_from: earliest order time to keep: ``YYYY-MM-DD``, optionally with ``HH:MM`` or
            ``HH:MM:SS`` after a space or a ``T``.
        date_to: latest order time to keep. A date without a time means 00:00, so add ``23:59:59``
            to keep the whole day. Either bound drops undated orders; neither filters payments or
            refunds.
        offhours: daily range ``HH:MM-HH:MM`` in which orders are flagged. May wrap past midnight.
        weekend: whether orders placed on a weekend are flagged.
    """

    date_from: str | None = None
    date_to: str | None = None
    offhours: str | None = None
    weekend: bool = False
    thresholds: Thresholds = Thresholds()

    def __post_init__(self) -> None:
        _parse_date_bound("date_from", self.date_from)
        _parse_date_bound("date_to", self.date_to)
        _parse_time_range(self.offhours)

    @property
    def earliest(self) -> datetime | None:
        return _parse_date_bound("date_from", self.date_from)

    @property
    def latest(self) -> datetime | None:
        return _parse_date_bound("date_to", self.date_to)

    @property
    def offhours_span(self) -> tuple[int, int] | None:
        """Start and end of the off-hours range, in minutes after midnight."""
        return _parse_time_range(self.offhours)


def _parse_date_bound(option_name: str, text: str | None) -> datetime | None:
    if not text:
        return None
    if not _DATE_BOUND_PATTERN.fullmatch(text):
        raise OptionError(
            f"{option_name} must be YYYY-MM-DD or YYYY-MM-DD HH:MM[:SS], not {text!r}"
        )
    try:
        return datetime.fromisoformat(text)
    except ValueError as error:
        raise OptionError(
            f"{option_name} is not a real calendar time: {text!r}"
        ) from error


def _parse_time_range(text: str | None) -> tuple[int, int] | None:
    if not text:
        return None
    match = _TIME_RANGE_PATTERN.fullmatch(text)
    if not match:
        raise OptionError(f"offhours must be HH:MM-HH:MM, not {text!r}")
    time_range = int(match[1]) * 60 + int(match[2]), int(match[3]) * 60 + int(match[4])
    if max(time_range) > _MINUTES_PER_DAY:
        raise OptionError(f"offhours must lie between 00:00 and 24:00, not {text!r}")
    return time_range


NIGHT_HOURS = "21:00-09:00"
DEFAULT_OPTIONS = RunOptions()
ALL_RULES_OPTIONS = RunOptions(offhours=NIGHT_HOURS, weekend=True)

# Defaults for the predefined queries: the report year, its batch cutoffs and a sample date range.
REPORT_YEAR = 2025
MIDYEAR_CUTOFF = date(REPORT_YEAR, 7, 1)
BATCH_CUTOFFS = (MIDYEAR_CUTOFF, date(REPORT_YEAR, 12, 1))
MIDSUMMER_OPTIONS = RunOptions(
    date_from=f"{REPORT_YEAR}-06-15", date_to=f"{REPORT_YEAR}-07-15"
)
