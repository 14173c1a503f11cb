"""DataFrame operators: cleaning steps, the fact join and data-quality checks."""
