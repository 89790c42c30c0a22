"""Column functions: dirty-number parsing, delinquency rules, calendar months."""
