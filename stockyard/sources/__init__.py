"""Where data comes from and goes to: landed Parquet tables, CSV landing
files, catalog tables replaced whole, JDBC tables, and market data derived
from stored quotes and provider payloads."""
