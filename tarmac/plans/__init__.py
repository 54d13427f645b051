"""Jobs: each builds one table or report from DataFrames, plus a (spark, root) entry point.

`root` is a folder holding the three input tables of the service:
ontime_reports.parquet and ontime_resubmissions.parquet (landed delivery rows
with their delivery_file and delivered_at lineage) and airport_refs.parquet.
"""
