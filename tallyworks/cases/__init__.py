"""Court cases: a registry of the cases that customers track, updated from the court search API.

Every document fetched for a case (its *payload*) is written to an append-only *status log*.
"""
