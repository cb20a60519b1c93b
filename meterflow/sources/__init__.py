"""Readers: folders of trip tables, monthly CSV/Parquet files, JDBC databases,
paged JSON APIs."""
