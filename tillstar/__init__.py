"""Retail sales warehouse and marts on Spark.

Raw sales deliveries are ingested into a typed staging table, turned into a star
schema (six dimensions with dense surrogate keys and a sales fact), checked for
key integrity, and summarised into six report marts. Every step is a DataFrame
function built from Spark built-ins, so Catalyst plans it and it scales out.
"""

__all__ = ["session", "schemas"]
