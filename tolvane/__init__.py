"""tolvane: Spark jobs for a molding shop's inspection and tool-wear data.

The package is a set of ``DataFrame -> DataFrame`` operators over the shop's
tables (products, dimensions, readings, molds, service records, machine state
and the arrival logs of forms, mold requests and uploaded files), plus jobs
that read whole tables from a folder and write their results back as
partitioned stores and snapshots.

Subpackages:

``sources``    typed table scans, schema lifting, file catalogs and sinks
``functions``  column expressions shared by the operators (parsing, text, formats)
``operators``  the query logic, one module per area
``plans``      jobs of ``(spark, root)`` that load tables, run operators, write
``streaming``  Structured Streaming versions of intake and inspection
"""

__version__ = "0.1.0"
