"""eventlake: Spark-native analytics for an event-ticketing platform.

Operators are functions from DataFrames to DataFrames (``eventlake.operators``),
readers and writers sit at the edges (``eventlake.sources``), streaming jobs live in
``eventlake.streaming`` and runnable jobs over a folder of source tables in
``eventlake.plans``.
"""

__version__ = "0.1.0"
