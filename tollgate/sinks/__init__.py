"""Sinks: checked writes of JSON Lines, CSV, Parquet and Delta outputs."""

from tollgate.sinks.writers import SAVE_MODES, SinkSpec, normalize_mode, normalize_paths, write, write_sink

__all__ = ["SAVE_MODES", "SinkSpec", "normalize_mode", "normalize_paths", "write", "write_sink"]
