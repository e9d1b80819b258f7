"""DataFrame-to-DataFrame operators, independent of where their inputs are stored.

Terminology:

- *sales*: rows with `customer_id`, `report_month` and the additive measures `purchases` and
  `revenue`. `purchases.to_sales` produces one per successful transaction.
- *buyer months*: sales aggregated to one row per customer and month with a purchase.
- *customer months*: buyer months, plus the months in which the customer only registered.

Operators aggregate to such a grain before partitioning by customer. Partial aggregation runs before
the shuffle, so even an account with a third of all rows causes no downstream skew.
"""
