"""End-to-end jobs composed from the operators, one module per data domain, each
with functions of (spark, data_dir) that run a job or report over a folder of tables."""
