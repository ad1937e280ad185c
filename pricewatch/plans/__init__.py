"""End-to-end batch jobs. Each reads its inputs, composes operators, writes its outputs and logs a summary."""
