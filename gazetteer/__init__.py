"""Batch and streaming reports over a landed gazetteer of cities, countries
and the languages spoken in them, built on Spark DataFrames."""
