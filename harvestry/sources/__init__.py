"""Readers for the captured tables and the two parsing stages (JSON list pages, HTML)."""
