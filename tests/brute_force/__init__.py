"""Slow Python reference implementations of queries that SQL cannot express. They share no code with the library.

A function named after a query returns its expected rows. Where the result is not unique, ``check_<query>``
takes the query's output and asserts its invariants.
"""
