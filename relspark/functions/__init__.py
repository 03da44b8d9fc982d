"""Column builders used by the operators and jobs."""
