"""Readers for tables and raw files, output writers, and incrementally updated tables."""
