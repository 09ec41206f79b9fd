"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds
ready-made jobs over a folder of tables.
"""
