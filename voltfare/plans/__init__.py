"""Batch jobs that compose operators into pipelines, reading inputs and writing results."""
