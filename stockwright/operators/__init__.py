"""DataFrame-to-DataFrame operators for stock, purchasing and sales.

`scan`, `joins`, `quantiles`, `pairs` and `components` are generic building blocks that preserve
parallelism under key skew. The other modules use them to implement the business logic.
"""
