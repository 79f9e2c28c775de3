"""Retail sales analytics on Spark: star schema loading, demand and spend
forecasts, market-basket rules and RFM customer segmentation, published as
tables, views and KPIs."""
