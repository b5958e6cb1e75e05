"""End-to-end jobs and named queries over a folder of landed feed tables."""
