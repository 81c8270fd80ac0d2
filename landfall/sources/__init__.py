"""Readers of the stage: object listing, routing, line landing and the raw change feed."""
