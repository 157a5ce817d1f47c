"""Table operators: de-duplication, matching joins, loads, history, checks."""
