"""Full and incremental loads of the medallion layers: raw files, bronze tables, silver facts and gold aggregates."""
