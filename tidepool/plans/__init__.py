"""Batch jobs over whole tables.  Each job takes the session and the folder of its input tables."""
