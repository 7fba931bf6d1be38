"""rxsupply: drug-shortage analytics on Spark.

Reads a nested product directory, a shortage list and a shortage revision feed, cleans them
into base tables, enriches shortages with package and product details, and answers supply-risk
questions with DataFrame plans. Start with :mod:`rxsupply.jobs` (one function per question,
taking a session and the folder of landed tables) or ``python -m rxsupply list``.
"""

__version__ = "0.1.0"
