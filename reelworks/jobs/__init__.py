"""End-to-end batch jobs. Each module's ``run`` is its entry point."""
