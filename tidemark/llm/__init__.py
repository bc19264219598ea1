"""Preparing text corpora for language-model training: scans, de-duplication, token counts and packing."""
