"""Column expressions for parsing, time arithmetic, price rules and display formatting."""
