"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them with production settings to a folder of tables.
"""
