"""Operators that prepare text corpora and embeddings for language-model training.

Every operator takes a DataFrame and column names and returns a DataFrame;
``verdant.llm.queries`` applies them to the tables of a folder.
"""
