"""tidemark: track which names the news mentions, on Spark.

The library turns news feed responses into article events, finds the
organisations, people, places and products each article names, counts them
in sliding event-time windows, keeps the counts in a day-partitioned history
and ranks the most mentioned names. Every operator is a plain
``DataFrame -> DataFrame`` (or ``Column -> Column``) function, so the same
code runs over batch tables and Structured Streaming sources.
"""

__version__ = "0.1.0"
