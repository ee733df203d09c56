"""Column expressions: each works on one row and never starts a job."""
