"""End-to-end jobs: the weekly pipeline and maintenance of its published data."""
