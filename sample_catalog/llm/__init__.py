"""Preparing text corpora for training language models: scoring, deduplication, filtering, extraction, packing.

Every module holds one operator that takes DataFrames and returns a DataFrame;
``jobs`` applies them to a folder of tables.
"""
