"""Preparation of text corpora for language-model training: language
identification, deduplication, decontamination, scoring and token counts."""
