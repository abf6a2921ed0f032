"""Continuously maintained results over line files as they land."""
