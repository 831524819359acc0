"""End-to-end pipelines that read datasets and write reports to an output folder."""
