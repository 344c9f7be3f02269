"""Reading inputs, decoding archive replies and staging files, fetching, and
storing tables atomically."""
