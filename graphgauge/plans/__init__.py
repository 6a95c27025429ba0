"""Utilities for truncating lineage and avoiding skew: scratch tables, salting and ranking."""
