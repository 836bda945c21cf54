"""Exceptions raised by spendloom jobs."""


class SpendloomError(Exception):
    """Base class for all spendloom exceptions."""


class MissingInputError(SpendloomError):
    """Raised when a table, file or required column is missing."""


class DataValidationError(SpendloomError):
    """Raised when rows violate an enforced validation rule."""


class LoadStopped(SpendloomError):
    """Raised when a load guard flags the batch as a truncated or corrupt export."""


class EmptyBatchError(LoadStopped):
    """Raised when the batch has no rows, even if the load is forced."""


class ConcurrentCommitError(SpendloomError):
    """Raised when another job modified the store while this job was running."""
