"""Parameters of a forecast run."""

from dataclasses import dataclass, field
from datetime import date, timedelta

from tallyworks.forecast.boosting import BoostingParams


@dataclass(frozen=True)
class ForecastSettings:
    """What a run learns from and how far it looks.

    With the defaults every forecast week lies before ``as_of``, so a run can be checked at once
    against what happened. Set ``settling_weeks`` to 0 to look into the future.

    Attributes:
        as_of: The day of the run.
        settling_weeks: The history ends this many weeks before ``as_of``.
        horizon: Weeks to forecast.
        min_history_rows: A shorter series gets no forecast.
        min_model_rows: A series with fewer usable rows gets a flat forecast instead of a model.
        max_task_rows: A longer series is never given to a single task.
    """

    as_of: date
    history_start: date = date(2023, 1, 1)
    settling_weeks: int = 13
    horizon: int = 12
    min_history_rows: int = 4
    min_model_rows: int = 10
    max_task_rows: int = 250_000
    model: BoostingParams = field(default_factory=BoostingParams)

    @property
    def cutoff(self) -> date:
        """The last day of the history."""
        return self.as_of - timedelta(weeks=self.settling_weeks)
