"""Continuous and incremental maintenance of the auctions table and hourly counts."""
