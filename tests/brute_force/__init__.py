"""Brute-force Python reference implementations of the queries. They share no code with the library.

Each takes a mapping of table name to rows (a list of dicts) and returns the result rows as dicts.
"""
