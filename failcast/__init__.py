"""Failure forecasting from early HPC job telemetry, on Spark."""

# Part of every forecast run's fingerprint: a change of stage semantics bumps it,
# so finished stages of an older version are never reused.
__version__ = "0.2.0"
