"""DataFrame operators: rules, quality checks, cleansing, relational operators,
skew-safe windows, profiling, exact quantiles, word counts and landed CSV text."""
