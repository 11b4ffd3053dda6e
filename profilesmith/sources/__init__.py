"""Readers for the snapshot tables and the raw interest log."""
