"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies each one to the tables of a
source folder.
"""
