"""Exceptions for job failures that an operator can act on."""


class GradewellError(Exception):
    """Base class for errors raised by this package."""


class MissingInputError(GradewellError, FileNotFoundError):
    """An input table, file or directory does not exist."""


class SchemaError(GradewellError, TypeError):
    """A required column is missing or has the wrong data type."""


class ReconciliationError(GradewellError):
    """A written output failed reconciliation against its input and was not published."""


class ConflictError(GradewellError):
    """The operation would overwrite data owned by another writer."""


class ConfigurationError(GradewellError):
    """The Spark session is missing a setting that the job requires."""


class ConvergenceError(GradewellError):
    """An iterative fit did not converge within its tolerance."""
