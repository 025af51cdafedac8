"""Preparing text corpora for language-model training.

Nothing outside this subpackage imports it. ``jobs`` applies each operator to the corpus tables
with production parameters; the other modules hold one operator each.
"""
