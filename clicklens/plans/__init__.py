"""SQL plans and end-to-end batch jobs."""
