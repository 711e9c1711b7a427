"""Batch jobs that update stored state or publish files. Each can be retried after a failure."""
