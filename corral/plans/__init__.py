"""The shelter jobs: cleaning, warehouse, reports, audits, registry, specimens."""
