"""Shared utilities: table specs, scratch storage, literal DataFrames and concurrent jobs."""
