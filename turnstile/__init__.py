"""turnstile: employee-turnover analytics as Spark jobs.

Cleans and joins HR extracts, derives features, trains a class-balanced
logistic model, scores employees in batches or as a stream, bands and
explains each score, compares decision thresholds and keeps an audit trail,
all as DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
