"""Plans: the silver build, reports, data-quality checks, audits and warehouse jobs."""
