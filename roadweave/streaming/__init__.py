"""Incremental jobs: stream matching and loading, and network refresh from edit batches."""
