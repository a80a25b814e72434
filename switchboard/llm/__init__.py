"""Preparing text corpora for language-model training: filtering, deduplication, tokenising, auditing.

Every module works on DataFrames and names the columns it reads, so tables may carry any other
columns. ``jobs`` holds the ready-made jobs over a folder of tables.
"""
