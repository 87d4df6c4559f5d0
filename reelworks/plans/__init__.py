"""Queries over the film catalogue and service data, written as DataFrame transformations.

Argument names indicate the input's processing stage: ``raw`` records have only string columns,
``typed`` records have their numeric columns cast, and ``films`` has one row per ``movie_id``.
"""
