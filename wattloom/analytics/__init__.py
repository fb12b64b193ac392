"""Analytics built on the models: balances, prices, bids, assets, forecasts and data quality."""
