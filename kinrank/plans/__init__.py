"""Batch jobs that compose operators, quarantine invalid rows, persist models and publish results."""
