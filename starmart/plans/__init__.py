"""Sales jobs: cleaning, the star model, quality checks, profiling, measures,
reports, and full and incremental loads."""
