"""Composed plans: the game load, the warehouse store and the load jobs."""
