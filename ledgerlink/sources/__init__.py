"""Reading source tables and the article file; writing and publishing outputs."""
