"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames. ``queries`` holds one ready-made
job per operator with production parameters.
"""
