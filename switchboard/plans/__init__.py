"""Pipelines and runnable jobs composed from the operators."""
