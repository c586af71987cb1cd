"""Spark-native home valuation: listing snapshot, regional enrichment,
hedonic price models, value scoring, accessory-unit income and market
reports, all as DataFrame jobs."""
