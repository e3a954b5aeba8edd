"""Relational and payload-decoding building blocks shared by the plans."""
