"""sluice: validate, enrich and route tabular records with Spark.

A dataflow reads files (or DataFrames), tags each row with the field checks
it fails, adds derived columns and writes accepted and rejected rows per
input file. Every operator is a Spark column expression, reader or writer.
"""
