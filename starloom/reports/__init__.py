"""Business reports on sales, customers, payments, fulfilment and stock."""
