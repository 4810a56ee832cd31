"""Exceptions raised when a job rejects a request before doing any work."""


class JobRejectedError(ValueError):
    """Raised when the arguments request an operation that the job does not allow."""


class MarketNotCovered(JobRejectedError):
    """Raised when a report is requested for a market that the coverage list does not allow."""
