"""Operators that prepare text corpora for training: cleaning, deduplication, decontamination, tokens and packing."""
