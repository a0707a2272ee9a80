"""Readers and writers for declared input tables, CSV folders, result files and scratch storage."""
