"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
