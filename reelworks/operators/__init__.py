"""Generic DataFrame operators. They take column names and are independent of the film schema.

Each is designed for skewed data, where a single key may account for a third of all rows.
"""
