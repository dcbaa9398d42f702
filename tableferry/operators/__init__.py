"""Table-level operations: copying, merging, sharding, reconciliation and tree numbering."""
