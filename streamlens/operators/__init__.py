"""Relational building blocks composed by the jobs in ``streamlens.plans``."""
