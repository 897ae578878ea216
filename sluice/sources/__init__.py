"""Explicit-schema readers and idempotent writers."""
