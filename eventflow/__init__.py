"""eventflow: event-stream operators for PySpark.

Every operator is a ``DataFrame -> DataFrame`` function usable with ``df.transform``.
Operators take the names of their key, event-time and arrival-order columns, and the
planning and execution is left to Spark (Catalyst, adaptive execution, Structured
Streaming). The ``jobs`` package binds the operators to the event tables.
"""

__version__ = "0.1.0"
