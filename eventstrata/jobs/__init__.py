"""Batch jobs that keep the lake's layers up to date."""
