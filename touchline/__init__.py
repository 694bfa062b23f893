"""Football statistics warehouse on Spark.

Turns periodic CSV feeds into cleaned bronze tables and a tested star
schema with league tables, player form and season summaries.
"""

__version__ = "0.1.0"
