"""Column expressions. They use built-in functions only and never start a job."""
