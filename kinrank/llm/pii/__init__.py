"""PII detection and redaction using only built-in Spark functions, so no Python runs on the executors.

``candidates`` generates overlapping candidate spans, favouring recall. ``detector`` scores them with boosted trees over
format and context features, keeps those above a calibrated threshold, and redacts them. ``practice`` generates
synthetic labelled sentences for users who have no training data.
"""
