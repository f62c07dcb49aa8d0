"""Low-rank factorization and pruning of weight matrices stored as rows."""
