"""DataFrame -> DataFrame operators: profiling, duplicates, scoring, cleaning, payments, history."""
