"""Contact-centre call analytics on Spark.

Turns exported contact trace records ("legs") into one clean row per call,
derives calendar fields, durations, service-level and survey flags, enriches
calls from keyed and date-ranged lookups, validates and publishes those
lookups, and produces audit reports -- all as DataFrame plans.
"""

__version__ = "0.1.0"
