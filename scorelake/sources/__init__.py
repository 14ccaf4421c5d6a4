"""Readers of landed feeds."""

from scorelake.sources.landed import read_landed

__all__ = ["read_landed"]
