"""Persisted tables that are updated incrementally per batch, without reprocessing history."""
