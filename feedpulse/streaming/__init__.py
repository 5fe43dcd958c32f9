"""Structured Streaming versions of the loads, metrics, alerts and tests."""
