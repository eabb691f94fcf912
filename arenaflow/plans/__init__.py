"""Composed plans: the warehouse of curated relations and marts, and jobs over a folder of tables."""
