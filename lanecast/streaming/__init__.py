"""Streaming jobs that update tables incrementally.

Readings can arrive weeks late and must still be processed, so no watermark could safely evict streaming state. State is
stored in the output tables instead: each micro-batch reads the affected rows and upserts its changes.
"""
