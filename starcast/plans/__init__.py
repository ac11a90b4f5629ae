"""Batch jobs and reports. Each takes a session and an input folder and returns a DataFrame.

A module named ``*_sql`` restates the results of its neighbour in plain DuckDB SQL, which the
tests compare them with.
"""
