"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on any table of texts; ``queries``
applies them to the corpus tables with production settings.
"""
