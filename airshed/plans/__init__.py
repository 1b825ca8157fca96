"""Composed jobs over a folder of landed tables: one refresh, single queries, incremental runs."""
