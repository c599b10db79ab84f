"""Jobs that report and resolve free-text mismatches between revenue, movies and distributors."""
