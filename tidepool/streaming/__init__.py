"""Structured Streaming pipelines.

Each pipeline reuses the batch parsers and operators of :mod:`tidepool.plans`,
keeps its progress in a checkpoint under the shared scratch folder, and writes
through sinks that tolerate a replayed micro-batch.
"""
