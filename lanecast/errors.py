"""Exceptions raised by jobs."""


class JobError(Exception):
    """Base class for errors in the inputs, stored results or configuration that the user must fix."""


class SchemaError(JobError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


class LeakageError(JobError):
    """Raised when a model's input contains information that is unavailable at prediction time."""


class EmptyTrainingSetError(JobError):
    """Raised when there are no rows to train a model on."""


class ModelMismatchError(JobError):
    """Raised when a stored model does not match its model card, feature list or input rows."""
