"""Whole jobs: the batch report run, incremental loads and table maintenance."""
