"""Transform stored price API responses into quotes, price history and tick messages."""
