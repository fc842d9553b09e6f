"""veritable: data-quality profiling, cleaning and reporting as Spark DataFrame operators.

Operators take and return lazy DataFrames; nothing is collected unless the answer
changes a schema (which columns to drop), and then only per-column counters.
"""

__version__ = "0.1.0"
