"""Exceptions for job failures that the user can act on."""


class PricewatchError(Exception):
    """Base class for exceptions explicitly raised by this library."""


class NoInputError(PricewatchError):
    """Raised when a job has no input: no valid link, no matching file or no warehouse."""


class ConfigurationError(PricewatchError):
    """Raised when a setting is missing or invalid for the job's environment."""


class WriteError(PricewatchError):
    """Raised when the written output does not match the expected data."""
