"""Query plans: warehouse jobs, analytics, audits, tag analytics, models."""
