"""DataFrame-to-DataFrame operators: the quote feed, per-asset series, portfolio
backtests, allocation scoring and search, and joins that split hot keys. Each
module has a ``*_sql`` sibling with DuckDB SQL stating what it returns."""
