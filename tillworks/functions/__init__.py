"""Column expressions for parsing raw strings into dates, numbers, monetary amounts and flags."""
