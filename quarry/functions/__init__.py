"""Column functions: Column in, Column out, built from Spark SQL expressions."""
