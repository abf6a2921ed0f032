"""Inputs: landing line tables, their parsers and file-format readers."""
