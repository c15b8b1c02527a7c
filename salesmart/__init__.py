"""salesmart: an incremental dealership-sales warehouse on Apache Spark.

Landed CSV sales files are copied above a stored high-water mark into an
accumulating bronze layer, refined into silver, and kept in a gold star schema
with stable surrogate keys, Type 1 dimension upserts and a mergeable fact
table.  Around that core sit data-quality audits, reports and streaming
variants of the same loads.  Everything is expressed with the DataFrame API so
that Catalyst and adaptive execution choose the physical plan.
"""

from salesmart.model import DIMENSIONS, LANDING_COLUMNS, DimensionSpec

__all__ = ["DIMENSIONS", "LANDING_COLUMNS", "DimensionSpec"]
