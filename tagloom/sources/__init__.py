"""Readers: warehouse tables, delimited text, row dumps, JDBC."""
