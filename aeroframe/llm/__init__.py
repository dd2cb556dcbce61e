"""Preparation of text corpora for language-model training.

Each module holds one operator that works on any DataFrame with a text column;
``aeroframe.llm.queries`` applies them to the standard tables (documents,
labels, benchmark, conversations) of one folder.
"""
