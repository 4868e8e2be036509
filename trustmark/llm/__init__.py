"""Preparing text corpora for model training: cleaning, de-duplication, scoring, tokenising and packing."""
