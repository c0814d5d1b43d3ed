"""Relational building blocks: staging filters, join chains, aggregates, ordering."""
