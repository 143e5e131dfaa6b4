"""Lakeworks: lakehouse data jobs written as Spark DataFrame transformations.

The package is a library of plain functions from DataFrames to DataFrames,
grouped by what they work on:

* ``sources``   -- readers and writers: raw files, topic streams, tables that
  are replaced, appended, sliced by partition or kept as readable versions.
* ``functions`` -- column expressions shared by the operators (money, time,
  JSON fields, hashed identifiers, text rendering).
* ``operators`` -- batch operators: order cleaning, merges, aggregates, data
  quality, change data capture, features, graphs, entities and triples.
* ``streaming`` -- Structured Streaming jobs built on the same operators.
* ``plans``     -- the named jobs that read a folder of tables and compose
  the operators into one result.

Every function leaves planning to Catalyst; nothing collects rows on the
driver except scalars such as convergence counts and bounded calendars.
"""

__all__ = ["session"]
