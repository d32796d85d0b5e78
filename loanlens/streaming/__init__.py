"""Structured Streaming versions of the rollups, freshness monitor, quality
checks and application scoring, restartable from their checkpoints."""
