"""Column expressions shared by the operators: missing values, text tidying,
hash splits and JSON message handling. All are built-in Spark expressions, so
they run inside whole-stage code generation."""
