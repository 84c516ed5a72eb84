"""Bus positions, processed in a three-layer medallion architecture.

A *poll* is one response from a position feed, and a *capture* is one vehicle's position at one timestamp.
*Bronze* stores the raw polls, *silver* the cleaned, deduplicated captures, and *gold* the aggregates.
"""
