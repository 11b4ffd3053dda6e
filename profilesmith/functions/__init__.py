"""Column expressions used by the operators. All are JVM built-ins."""
