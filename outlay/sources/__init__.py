"""I/O for source archives, landed files, stored ledgers, keyed tables and reports."""
