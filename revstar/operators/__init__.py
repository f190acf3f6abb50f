"""Relational building blocks and aggregate expressions shared by the jobs."""
