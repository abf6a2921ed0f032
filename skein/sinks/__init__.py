"""Unquoted delimited text outputs, plain or routed into one folder per bucket."""

from skein.sinks.text import delimited_line, write_delimited, write_routed

__all__ = ["delimited_line", "write_delimited", "write_routed"]
