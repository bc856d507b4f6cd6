"""Run parameters of the lift programme."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one daily run.

    ``as_of`` is the run date; the population window covers ``window_days``
    days before it through the run date, and target rides run from
    ``programme_start`` through the run date, all calendar days whole.
    """

    as_of: date = date(2024, 6, 30)
    window_days: int = 56
    programme_start: date = date(2024, 3, 1)
    k: int = 5
    seed: int = 42
    starts: int = 10
    max_iter: int = 300
    z_threshold: float = 3.0
    default_cluster: int = 0
    batch_rows: int = 100_000
    task_attempts: int = 3

    def at(self, as_of: date | datetime | str) -> RunConfig:
        """The same configuration for another run date."""
        if isinstance(as_of, str):
            as_of = date.fromisoformat(as_of[:10])
        if isinstance(as_of, datetime):
            as_of = as_of.date()
        return replace(self, as_of=as_of)


DEFAULT_RUN = RunConfig()
