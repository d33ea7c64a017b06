"""Errors raised before any data is read or written."""


class ConfigError(ValueError):
    """A dataflow, sink or check list that cannot run as declared."""
