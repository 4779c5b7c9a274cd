"""Tables that are updated incrementally as receipts are recorded."""
