"""Batch jobs from input paths to output paths. Each job can be rerun and overwrites its previous output."""
