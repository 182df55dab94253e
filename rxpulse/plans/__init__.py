"""End-to-end jobs over a data folder: each reads raw tables, cleans them,
runs operators and, where the job owns outputs, writes them."""
