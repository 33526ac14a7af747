"""Text-corpus operators: cleaning, deduplication, mixing, tokens and search.

Each module holds one operator that takes and returns DataFrames;
``lapak.llm.queries`` applies them to the tables of a folder.
"""
