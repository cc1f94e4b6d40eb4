"""Preparation of text corpora for training: quality, language, toxicity, duplicates, mixing."""
