"""Table operators: cleaning, reports, audits, catalog joins, estimates and models."""
