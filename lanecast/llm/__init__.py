"""Corpus preparation for language model training: filtering, deduplication, redaction, token counting and packing.

Nothing else in lanecast depends on this package.
"""
