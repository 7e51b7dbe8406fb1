"""Preparing text corpora for training: filtering, near duplicates, leaks, privacy, formatting, sharding, packing."""
