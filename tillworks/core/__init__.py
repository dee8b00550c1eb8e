"""Building blocks that know nothing of the shop: sessions, scratch space, and joins, windows and graphs at scale."""
