"""Spark jobs for processing crypto prices and blockchain transactions, and for monitoring their collectors."""
