"""Reusable DataFrame operators: filters, lookup joins, aggregates, table operations."""
