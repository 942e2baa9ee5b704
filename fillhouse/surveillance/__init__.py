"""Trade surveillance: wash trading, copy trading, wallet rings, share flows and unusual wallets."""
