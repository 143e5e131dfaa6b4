"""Named jobs: each reads a folder of the shop's tables and returns one result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are the documented ones.  Jobs that write tables write under a new
folder of the session's shared work root unless a target is given.
"""
