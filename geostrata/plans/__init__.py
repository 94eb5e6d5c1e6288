"""Batch jobs and analyses, composed from the operators.

Jobs take a :class:`~geostrata.sources.lake.Lake` or a table and write to it. Analyses take
DataFrames with the silver schema and return DataFrames, so they work on both the stored silver
table and events cleaned on the fly.
"""
