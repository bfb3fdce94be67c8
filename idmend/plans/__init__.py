"""Batch jobs that compose operators, write tables and validate the output."""
