"""Procurement cost analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` the DataFrame transformations, ``sources``
the readers and writers, and ``plans`` the jobs that orchestrate them. ``streaming`` updates the
same tables incrementally, and ``models`` suggests values that are missing from the exports.
"""

from spendloom.rules import DEFAULT_RULES, BusinessRules
from spendloom.session import build_session

__all__ = ["DEFAULT_RULES", "BusinessRules", "build_session"]
__version__ = "0.1.0"
