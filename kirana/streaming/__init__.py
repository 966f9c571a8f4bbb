"""Structured Streaming consumers of the sale-event log."""
