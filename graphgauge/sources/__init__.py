"""Readers and writers for text folders, edge lists, adjacency chunks, block stores and reports."""
