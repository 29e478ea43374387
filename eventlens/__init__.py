"""eventlens: event-log analytics on Spark DataFrames.

Sliding-window item rankings, daily click caps with spam warnings, marketing
channel statistics, login-failure detectors, raw log parsing with quarantine,
data-quality reports and idempotent landing of event tables.  Batch jobs are
plain DataFrame plans; streaming jobs use Structured Streaming state.
"""

__version__ = "0.1.0"
