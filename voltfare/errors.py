"""Exceptions raised by jobs."""


class InputError(ValueError):
    """A required table, column, metric or saved model is missing or has the wrong type."""


class RejectedModelError(RuntimeError):
    """A newly trained forecaster does not outperform the naive baselines by the margin required for deployment."""
