"""Feed extraction: retailer responses in four dialects to uniform item rows.

Every dialect is parsed with ``from_json`` against an explicit schema whose
leaves are strings, which keeps objects as minified text in original key
order and numbers as written; entries of arrays are exploded with their
positions, and "first seen" is a ``min_by`` over ``(capture_seq, position)``
per key, which combines map-side.
"""
