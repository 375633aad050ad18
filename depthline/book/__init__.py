"""Point-in-time order book analytics: levels, quotes, depth and liquidity."""
