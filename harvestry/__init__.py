"""Catalogue extraction and reconciliation on Spark.

Turns captured catalogue payloads (paged JSON list responses, HTML detail pages,
older list and pop-up pages, a key/value log) into typed, validated, keyed
tables and exports, with DataFrame logic that Catalyst plans and distributes.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "sinks", "streaming"]
