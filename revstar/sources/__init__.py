"""Input tables, the warehouse of stored tables, the file ledger and landed files."""
