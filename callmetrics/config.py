"""Targets, bands, metric labels and sheet layout.

Every report takes these as parameters; the defaults are the service's
published standards: 95% of answered calls answered within 60 seconds and
fewer than 5% of calls abandoned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Metric codes of the returns and the model column each one fills.
METRIC_COLUMNS: dict[str, str] = {
    "A01": "calls_received",
    "A03": "calls_answered",
    "B01": "calls_answered_60s",
    "B02": "calls_abandoned",
    "C01": "calls_triaged",
}

# The five call counts, in model column order.
CALL_COUNTS: tuple[str, ...] = (
    "calls_received",
    "calls_answered",
    "calls_answered_60s",
    "calls_abandoned",
    "calls_triaged",
)

# Disposition outcomes of triaged calls; optional, null when not supplied.
OUTCOME_COUNTS: tuple[str, ...] = ("referred_ambulance", "recommended_etc")

ALL_COUNTS: tuple[str, ...] = CALL_COUNTS + OUTCOME_COUNTS

# Label columns of a provider line.
PROVIDER_KEYS: tuple[str, ...] = ("region_code", "contract_code", "contract_name")

DAILY_KEYS: tuple[str, ...] = ("date",) + PROVIDER_KEYS
WEEKLY_KEYS: tuple[str, ...] = ("week_ending",) + PROVIDER_KEYS

# Single-metric workbook sheets and the metric each one carries.
SINGLE_METRIC_SHEETS: dict[str, str] = {
    "Calls Received": "A01",
    "Calls Abandoned": "B02",
    "Triaged Calls": "C01",
}

# The banded sheet: header labels choose A03 or B01 per column band.
BANDED_SHEET = "Calls Answered in 60s"
BANDED_METRICS: tuple[str, ...] = ("A03", "B01")


@dataclass(frozen=True)
class Targets:
    """Service-level targets, in percent."""

    answer_60s: float = 95.0
    abandon: float = 5.0


@dataclass(frozen=True)
class Bands:
    """Red/amber/green cut-offs for the answer rate (higher is better) and
    the abandon rate (lower is better), in percent."""

    answer_green: float = 95.0
    answer_amber: float = 88.0
    abandon_green: float = 5.0
    abandon_amber: float = 8.0


@dataclass(frozen=True)
class SheetLayout:
    """Zero-based positions in a decoded metric sheet."""

    label_row: int = 12
    date_row: int = 13
    first_provider_row: int = 16
    region_col: int = 1
    code_col: int = 2
    name_col: int = 3
    first_value_col: int = 5
    single_metric_sheets: dict[str, str] = field(
        default_factory=lambda: dict(SINGLE_METRIC_SHEETS)
    )
    banded_sheet: str = BANDED_SHEET
    banded_metrics: tuple[str, ...] = BANDED_METRICS


DEFAULT_TARGETS = Targets()
DEFAULT_BANDS = Bands()
DEFAULT_LAYOUT = SheetLayout()
