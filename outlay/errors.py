"""Exceptions raised for invalid job inputs and outputs."""


class OutlayError(Exception):
    """Base class for Outlay exceptions."""


class MissingInput(OutlayError, FileNotFoundError):
    """Raised when a source does not exist or has no data to process."""


class UnsupportedFormat(OutlayError, ValueError):
    """Raised when a path's extension is not a format the job can read or write."""


class RejectedData(OutlayError):
    """Raised in strict mode for data that would otherwise be quarantined."""


class OccupiedOutput(OutlayError, FileExistsError):
    """Raised when a write would overwrite something other than previous job output."""
