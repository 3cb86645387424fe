"""Batch jobs that combine sources, operators and models. Each job is safe to rerun."""
