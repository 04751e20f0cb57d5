"""Preparation of text corpora: filtering, deduplication, mixing, sharding, search.

Each module holds one operator that takes and returns DataFrames, next to a
thin job that applies it to a folder of tables.
"""
