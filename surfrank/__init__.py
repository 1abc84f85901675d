"""surfrank: link ranking and structural analysis of large directed graphs on Spark.

The package is organised by role:

* ``sources``   – readers and writers (Parquet tables, adjacency text, rank text, generators)
* ``functions`` – Column expressions shared by many jobs (text grammar, rank update)
* ``operators`` – DataFrame-to-DataFrame graph operators (degrees, ranking loop, triangles, ...)
* ``plans``     – end-to-end jobs over the follow graph, the co-purchase graph and friends
* ``streaming`` – Structured Streaming ingestion and maintenance jobs
"""

__version__ = "0.1.0"
