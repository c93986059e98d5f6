"""Preparing text corpora for language-model training: deduplication,
decontamination, filtering, extraction, formatting and mixing on Spark."""
