"""Column expressions shared by the jobs. Everything here returns a
``pyspark.sql.Column`` built from Spark's own functions, so it runs inside
whole-stage codegen with no Python in the row path."""
