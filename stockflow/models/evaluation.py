"""Backtest results and metric reporting."""

import logging
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """A model fitted on a training period, with predictions and metrics for a later test period.

    ``model`` is ``None`` if training data was insufficient and a fallback rule was used.
    A metric is ``None`` if the test period has no known outcomes.
    """

    model: Transformer | DataFrame | None
    predictions: DataFrame
    metrics: dict[str, float | None]

    def report(self, name: str) -> DataFrame:
        """Log the held-out metrics and return the predictions."""
        log.info("%s, held out: %s", name, self.metrics)
        return self.predictions
