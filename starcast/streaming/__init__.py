"""Structured Streaming jobs that incrementally update tables or score incoming pairs.

Each job takes a session, an input folder and a ``state`` folder. It processes the files that have
arrived since its last run with that state folder and returns the updated result.
"""
