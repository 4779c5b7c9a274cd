"""User-facing exceptions raised by jobs."""


class SupplycastError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InputError(SupplycastError):
    """A required table or column is missing or invalid."""


class SettingError(SupplycastError, ValueError):
    """A parameter has an invalid value."""


class ForecastError(SupplycastError):
    """A set of forecasts cannot be published or scored."""
