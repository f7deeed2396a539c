"""Table operators. Each takes its column names as arguments and works on any DataFrame."""
