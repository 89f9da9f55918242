"""Whole jobs over a folder of tables: each reads inputs, chains operators, writes outputs."""
