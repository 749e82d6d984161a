"""Preparing text for language-model training: counting, filtering, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of stored tables.
"""
