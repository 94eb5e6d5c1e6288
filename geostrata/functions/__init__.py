"""Column expressions that run in the JVM without triggering a job or starting a Python worker."""
