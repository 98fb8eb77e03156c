"""Statistical models of demand, guests and bills."""
