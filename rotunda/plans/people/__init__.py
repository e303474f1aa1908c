"""Legislator data pipelines: the roster, manual research and encyclopedia biographies."""
