"""ledgerstar: a Spark-native retail sales warehouse.

Loads operational extracts into typed staging tables, builds a star schema
(dimensions with surrogate keys and Unknown members, a generated calendar,
sales and target facts), audits keys and required columns, and publishes
reports of sales against targets -- all with the DataFrame API.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
