"""Sinks: the results table and its upkeep, quarantine tables, topics."""
