"""Readers for the event logs, their text exports and the configuration tables."""
