"""Exceptions for expected job failures."""


class InputError(ValueError):
    """The input is missing, lacks required columns or exceeds a size limit."""


class FitError(ValueError):
    """The requested model cannot be fitted to the data."""
