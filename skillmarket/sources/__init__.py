"""Readers and writers: input tables, landed responses, CSV, the warehouse and relational databases."""
