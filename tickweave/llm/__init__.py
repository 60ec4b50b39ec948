"""Preparation of text for language-model training: filters, deduplication, token work and vector search.

Every operator takes DataFrames and returns one; :mod:`tickweave.llm.jobs` applies them to the tables of a folder.
"""
