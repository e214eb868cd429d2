"""Bitcoin transaction extraction and the downstream ledger, fee and graph reports."""
