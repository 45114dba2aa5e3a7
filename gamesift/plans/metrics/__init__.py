"""Daily rollups and the product metrics built on them."""
