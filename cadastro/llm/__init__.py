"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, web pages or
conversations: quality rules, near-duplicate joins, substring deduplication,
benchmark decontamination, packing, chat formatting, URL filtering, token
files, toxicity scoring and language identification.
"""
