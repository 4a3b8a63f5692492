"""Features, models and evaluation built on pyspark.ml and native aggregates."""
