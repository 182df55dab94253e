"""Structured Streaming jobs: incremental sales load, continuously
maintained monthly demand and rep productivity, and the prescriber
dimension merge.  All keep their progress in a checkpoint folder and write
every micro-batch idempotently, so a stopped job resumes after its last
committed batch without loss or double counting."""
