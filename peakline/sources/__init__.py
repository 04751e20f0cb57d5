"""Where data comes from and goes to: declared table schemas, price files on storage,
raw price-line parsing and loading, and text export of the series."""
