"""starkiln: incremental star-schema warehouse jobs on Apache Spark.

The library lands operational sales rows in a bronze layer by a high-water
mark, enriches them into a silver table, keeps Type 1 gold dimensions with
stable surrogate keys, upserts a fact table, and runs grouped reports on top.
Every step is a DataFrame operator; table and column names come from small
specs so the same code serves any star of the same shape.
"""

__version__ = "0.1.0"
