"""Preparing text and vectors for training large language models, as Spark jobs."""
