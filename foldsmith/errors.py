"""Exceptions raised when a job cannot run."""


class JobError(ValueError):
    """A job cannot run with the given inputs. ``status`` is the error code used in batch reports."""

    status = "refused"


class InvalidLearnerError(JobError):
    """The learner is unknown or does not support the requested operation."""

    status = "bad_learner"


class InvalidParametersError(JobError):
    """A parameter is missing, non-numeric or out of range."""

    status = "bad_params"


class UnusableData(JobError):
    """The data is missing required columns, rows or classes."""

    status = "no_data"


class ConvergenceError(UnusableData):
    """A solver failed to converge within its tolerance on this data."""


class OutputExistsError(JobError):
    """The output folder already holds this job, and continuing it was not asked for or is unsafe."""

    status = "output_exists"
