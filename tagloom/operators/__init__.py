"""Relational, evidence and trip operators over DataFrames."""
