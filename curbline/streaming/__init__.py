"""Incremental streaming jobs over the bronze layer. Each run processes new files, then stops."""
