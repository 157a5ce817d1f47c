"""comptoir: a business-data warehouse built from Spark DataFrame jobs.

Raw feeds of five business domains (sales, finance, marketing, support and
stock) are landed as text, typed and cleaned in staging, matched and
de-duplicated, and assembled into marts, measures, data-quality checks and
role-filtered extracts.  Every step is a lazy DataFrame transformation, so
Catalyst plans each mart end to end.
"""

__all__ = ["session", "tables"]
