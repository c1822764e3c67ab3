"""Column expressions for text, dates, money, pricing, CSV parsing and file naming."""
