"""Embed manuals and the column catalog for vector search, and retrieve passages for analysts' questions."""
