"""Preparing text for training language models: deduplication, filtering,
language and quality models, main-text extraction and sequence packing.

Each module holds one operator on DataFrames with any columns beside the
ones it names; ``jobs`` applies them to the tables of a folder.
"""
