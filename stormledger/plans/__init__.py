"""End-to-end pipelines: landing downloaded files, the full daily rebuild, and the incremental refresh."""
