"""Pharmacy inventory: the star schema over the weekly ledger, stock alerts, lots and measures.

A *series* is one product in one stock room. The *ledger* has one row per series, week and lot.
"""
