"""Parsers for hand-written data dictionary layouts. Each converts documents into `statements`.

All patterns match whitespace with possessive quantifiers, so they take linear time on whitespace runs of any length.
"""
