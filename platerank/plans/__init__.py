"""End-to-end pipelines that update the stored tables with each new run."""
