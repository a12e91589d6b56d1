"""Operators for preparing text corpora: cleaning, classifying, de-duplicating and mixing.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to whole tables with production settings.
"""
