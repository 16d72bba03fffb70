"""Statistical models built on the fact table: execution effects, budget clusters and year-end forecasts."""
