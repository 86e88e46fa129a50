"""Readers for the stored tables and raw feeds, and writers for outputs."""
