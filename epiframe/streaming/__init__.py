"""Structured Streaming versions of the latest-report upsert, the input
checks, the file ingest and the two rolling metrics.

Each stream checkpoints its progress in a checkpoint folder, and every
sink is keyed by the micro-batch id, so a stopped stream restarts where
it left off without losing a row or applying one twice.
"""
