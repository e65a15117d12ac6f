"""Preparing text collections for training language models.

Each module holds one operator over a table of documents or pages:
mixing, archives, token counts, personal data, near duplicates, test-set
leaks, repeated passages, quality rules, toxicity and license notices.
"""
