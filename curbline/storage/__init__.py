"""Table storage: the data lake layout, its catalog, and scratch space on shared storage."""
