"""Batch jobs that read sources, apply operators and write tables. Every job is safe to interrupt and rerun."""
