"""Helper functions shared by operators.

Scalar functions take and return SQL expression strings, so they can be nested and used in `selectExpr`,
`where`, `with_columns` and `named_aggregates`.
"""
